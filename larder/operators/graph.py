"""Graph algorithms over edge DataFrames.

Every iteration is a handful of joins and aggregations; iterative loops cut
their lineage with reliable checkpoints into the session's checkpoint
folder, so a lost executor costs one round, not the whole history.

* :func:`connected_components` - alternating large-star and small-star
  rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
  SoCC 2014), which converge in a logarithmic number of rounds and whose
  per-node work is a min-aggregate, safe for nodes of huge degree.
* :func:`pagerank` - power iteration with dangling mass spread uniformly.
* :func:`second_degree` - exact count of nodes at distance two.  Paths
  through the few highest-degree nodes ("hubs") are counted with per-node
  bitmasks of adjacent hubs instead of pairs; paths through other nodes are
  listed as pairs within tasks, which return counts (see
  :mod:`larder.operators.meetings`), so no pairs are shuffled or stored.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators import meetings
from larder.session import ensure_checkpoint_dir


# Pairs of neighbours that a task lists at a time.
PAIR_BLOCK = meetings.PAIRS


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each undirected edge once as ``(a, b)`` with ``a > b``; self loops dropped."""
    return (
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def symmetric(edges: DataFrame) -> DataFrame:
    """Both directions ``(src, dst)`` of each undirected edge ``(a, b)``."""
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # m(u): the smallest of u and its smaller neighbours.  Each edge (a, b)
    # becomes (a, m(b)).
    smallest = edges.groupBy("a").agg(F.min("b").alias("_m"))
    m = smallest.select(F.col("a").alias("b"), F.least("a", "_m").alias("_m"))
    linked = edges.join(m, "b", "left")
    return linked.select("a", F.coalesce("_m", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # m(u): u's smallest neighbour.  u and each of its smaller neighbours
    # are linked to m(u).
    m = edges.groupBy("a").agg(F.min("b").alias("_m"))
    neighbours = edges.join(m, "a").where(F.col("b") != F.col("_m")).select(
        F.col("b").alias("a"), F.col("_m").alias("b")
    )
    return neighbours.unionByName(m.select("a", F.col("_m").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id",
                         max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: each node's component is its smallest member.

    ``edges`` holds undirected edges as ``(a, b)`` with ``a > b`` (see
    :func:`undirected`).  Nodes without edges are their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = edges.checkpoint(eager=True)
    current_count = current.count()
    for _ in range(max_rounds):
        following = _small_star(_large_star(current)).checkpoint(eager=True)
        following_count = following.count()
        # Both are sets of distinct edges: equal sizes and no new edge mean equal.
        same = following_count == current_count and following.subtract(current).isEmpty()
        current, current_count = following, following_count
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("a").alias(node), F.col("b").alias("component"))
    return nodes.select(node).join(roots, node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, node: str = "id", damping: float = 0.85,
             tol: float | None = None, max_iter: int = 200, checkpoint_every: int = 5) -> DataFrame:
    """``(node, rank)`` of the stationary PageRank vector; ranks sum to 1.

    ``edges`` holds distinct directed edges ``(src, dst)`` between nodes.
    Rank of nodes without out-edges is spread evenly over all nodes.  Stops
    when the L1 change of an iteration is below ``tol``; by default
    ``1e-6 / N``, small against the smallest possible rank ``(1 - d) / N``
    whatever the number of nodes N, and fails if ``max_iter`` rounds do not
    get there.

    The weighted edges are written once as a table bucketed by source, so
    every round joins them to the ranks without shuffling the edges: only the
    ranks (one row per node) and the per-node contributions move; the table is
    dropped when the ranks are final.  Each round's ranks are
    cached; every ``checkpoint_every`` rounds they are written as a reliable
    checkpoint, so recomputing lost ranks never replays more rounds.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    ids = nodes.select(node).distinct()
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(None).cast("double"))
    if tol is None:
        tol = 1e-6 / n
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = edges.join(outdeg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w")
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"larder_rank_links_{uuid.uuid4().hex}"
    weighted.write.bucketBy(buckets, "src").mode("errorifexists").saveAsTable(table)
    try:
        links = spark.table(table)
        flags = ids.join(outdeg.select(F.col("src").alias(node), F.lit(False).alias("_dangling")), node, "left")
        flags = flags.select(node, F.coalesce("_dangling", F.lit(True)).alias("_dangling")).checkpoint(eager=True)
        ranks = flags.select(node, "_dangling", F.lit(1.0 / n).alias("rank"))
        base = (1.0 - damping) / n
        # Rank held by nodes without out-edges, spread over all nodes next round.
        dangling = ranks.agg(F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(0.0))).first()[0]
        for step in range(1, max_iter + 1):
            # Each round refers to the previous ranks once, so plans stay small.
            contrib = links.join(ranks.select(F.col(node).alias("src"), "rank"), "src").groupBy(
                F.col("dst").alias(node)
            ).agg(F.sum(F.col("rank") * F.col("_w")).alias("_in"))
            following = flags.join(contrib, node, "left").select(
                node, "_dangling",
                (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            )
            following = following.checkpoint(eager=True) if step % checkpoint_every == 0 else following.cache()
            previous = ranks.select(node, F.col("rank").alias("_previous"))
            change, dangling = following.join(previous, node).agg(
                F.sum(F.abs(F.col("rank") - F.col("_previous"))),
                F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(0.0)),
            ).first()
            ranks.unpersist()
            ranks = following
            if change < tol:
                break
        else:
            raise RuntimeError(f"ranks did not converge in {max_iter} rounds")
        # Checkpointed so the result no longer depends on the edge table.
        final = ranks.select(node, "rank").checkpoint(eager=True)
        ranks.unpersist()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return final


def _subset_sums(bits: int):
    """For every mask t over ``bits`` bits: the rows whose mask is a subset of t."""
    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        f = np.zeros(1 << bits, dtype=np.int64)
        np.add.at(f, pdf["mask"].to_numpy(dtype=np.int64), pdf["users"].to_numpy(dtype=np.int64))
        for i in range(bits):
            step = 1 << i
            view = f.reshape(-1, 2 * step)
            view[:, step:] += view[:, :step]
        return pd.DataFrame({"mask": np.arange(1 << bits, dtype=np.int64), "subset_users": f})

    return transform


def second_degree(nodes: DataFrame, edges: DataFrame, node: str = "id", hubs: int = 16) -> DataFrame:
    """``(node, friends, second_degree)``: distinct neighbours, and distinct
    nodes at distance exactly two.

    ``edges`` holds undirected edges ``(a, b)`` with ``a > b``.  The ``hubs``
    nodes of highest degree are handled by bitmasks: each node carries the
    set of hubs it touches, and two nodes meet through a hub exactly when
    their masks intersect.  How many nodes a mask meets follows from a
    subset-sum transform over the 2^hubs possible masks, a table whose size is
    fixed by ``hubs``, whatever the graph size.  Paths through other nodes are
    listed as pairs within tasks, so shuffled data grows with the edges only.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Intermediates used by several branches are checkpointed once.
    both = symmetric(edges).checkpoint(eager=True)
    degree = both.groupBy(F.col("src").alias(node)).agg(F.count(F.lit(1)).alias("friends"))
    top = degree.orderBy(F.desc("friends"), F.asc(node)).limit(hubs)
    hub_bits = top.select(
        F.col(node).alias("_hub"),
        (F.row_number().over(_window_by_degree(node)) - 1).alias("_bit"),
    )
    hub_set = F.broadcast(hub_bits)

    flagged = both.join(hub_set, both["src"] == hub_set["_hub"], "left")
    masks = flagged.where(F.col("_bit").isNotNull()).groupBy(F.col("dst").alias(node)).agg(
        F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), _bit)")).alias("mask")
    )
    all_nodes = nodes.select(node).distinct()
    node_masks = all_nodes.join(masks, node, "left").select(
        node, F.coalesce("mask", F.lit(0).cast("long")).alias("mask"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint(eager=True)
    n = node_masks.count()

    # Every node counts as its own neighbour here.  What two steps reach is then the node, its
    # neighbours and those at distance two, and taking the first two off leaves the last.
    selves = node_masks.select(F.col("_id").alias("via"), F.col("_id").alias("end"), "mask", F.lit(False).alias("_via_hub"))
    steps = flagged.join(node_masks.select(F.col(node).alias("src"), F.col("_id").alias("via")), "src").join(
        node_masks.select(F.col(node).alias("dst"), F.col("_id").alias("end"), "mask"), "dst").select(
        "via", "end", "mask", F.col("_bit").isNotNull().alias("_via_hub")).unionByName(selves).checkpoint(eager=True)
    light = meetings.meet(
        steps.where("NOT _via_hub").select("via", F.col("end").alias("one"), "mask"),
        steps.select("via", F.col("end").alias("other"), "mask"), meetings.unmasked_counts, meetings.UNMASKED, most=PAIR_BLOCK)
    light_counts = light.groupBy(F.col("one").alias("_id")).agg(F.sum("met").alias("_light"))

    # Nodes met through hubs: all nodes but those whose mask misses ours.
    mask_counts = node_masks.groupBy("mask").agg(F.count(F.lit(1)).alias("users"))
    full = (1 << hubs) - 1
    subset = (
        mask_counts.withColumn("_one", F.lit(0)).groupBy("_one")
        .applyInPandas(_subset_sums(hubs), "mask long, subset_users long")
    )
    # Nodes whose mask misses m are those whose mask lies within the complement.
    missing = subset.select(
        (F.lit(full).cast("long").bitwiseXOR(F.col("mask"))).alias("mask"), "subset_users"
    )
    # At most one row per mask, a number fixed by ``hubs``.
    via_hubs = node_masks.join(F.broadcast(missing), "mask", "left").select(
        node, "_id",
        F.when(F.col("mask") != 0, F.lit(n) - F.col("subset_users")).otherwise(F.lit(0)).alias("_hub_reach"),
    )

    zero = F.lit(0).cast("long")
    friends = F.coalesce("friends", zero)
    # Nodes met through hubs, and the others that two steps reach.
    reach = F.col("_hub_reach") + F.coalesce("_light", zero) - 1 - friends
    return via_hubs.join(degree, node, "left").join(light_counts, "_id", "left").select(
        node, friends.alias("friends"), reach.cast("long").alias("second_degree")
    )


def _window_by_degree(node: str) -> Window:
    return Window.orderBy(F.desc("friends"), F.asc(node))
