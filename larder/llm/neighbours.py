"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each with its own codebook, so that two small
codebooks make a fine grid of cells (Babenko and Lempitsky, "The Inverted
Multi-Index", CVPR 2012).  A query ranks the centroids of each half and visits
pairs of them best first, with a heap, until the visited cells hold enough
vectors; those are then ranked by their real inner product.

How many are enough is measured: some queries are compared with all vectors, and the
number is chosen that finds the wanted share of their neighbours.  It is small where
vectors form clusters, and about half of all vectors where they have no structure.

Neighbouring cells share a shard, and a query goes only to shards with cells that it
visits.  A crowded cell is spread over several shards, so it is no larger task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read, settled, sized

NEAREST = 20
CENTROIDS = 64
# Vectors that the codebooks are learned from, about.
SAMPLE = 8_192
ROUNDS = 12
# Share of the true neighbours to find, and about how many queries it is measured on.
RECALL = 0.93
MEASURED = 256
# Numbers in the vectors of a shard, and queries that meet a shard in one task and at a time.
SHARD_NUMBERS = 1 << 20
QUERY_BLOCK = 2_048
QUERIES_AT_ONCE = 128


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(points: np.ndarray, centroids: int = CENTROIDS) -> np.ndarray:
    """Centroids of ``points`` by k-means."""
    rng = np.random.default_rng(0)
    centres = points[rng.permutation(len(points))[:centroids]].copy()
    for _ in range(ROUNDS):
        own = nearest_centroids(points, centres)
        for i in np.unique(own):
            centres[i] = points[own == i].mean(axis=0)
    return centres


def nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def best_pairs(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Index pairs in order of falling sum of ``first[i] + second[j]``."""
    one, two = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b = (-first[one]).tolist(), (-second[two]).tolist()
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(one[i]), int(two[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


class MultiIndex:
    """Two codebooks, and how many vectors each pair of centroids holds."""

    def __init__(self, sample: np.ndarray):
        self.half = sample.shape[1] // 2
        self.books = codebook(sample[:, :self.half]), codebook(sample[:, self.half:])
        self.sizes = np.zeros(len(self.books[0]) * len(self.books[1]), np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first = nearest_centroids(vectors[:, :self.half], self.books[0])
        return first * len(self.books[1]) + nearest_centroids(vectors[:, self.half:], self.books[1])

    def visited(self, query: np.ndarray, least: int) -> np.ndarray:
        """Marks the cells to visit: the most promising that hold ``least`` vectors together."""
        out, found = np.zeros(len(self.sizes), bool), 0
        for i, j in best_pairs(self.books[0] @ query[:self.half], self.books[1] @ query[self.half:]):
            if found >= least:
                break
            cell = i * len(self.books[1]) + j
            out[cell] = True
            found += self.sizes[cell]
        return out

    def before(self, query: np.ndarray) -> np.ndarray:
        """For each cell, how many vectors lie in more promising ones."""
        order = np.argsort(-np.add.outer(self.books[0] @ query[:self.half], self.books[1] @ query[self.half:]).ravel(), kind="stable")
        out = np.empty_like(self.sizes)
        out[order] = np.cumsum(self.sizes[order]) - self.sizes[order]
        return out

    def shards(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last shard of each cell, if shards hold about ``rows`` vectors."""
        ends = np.cumsum(self.sizes)
        return (ends - self.sizes) // rows, np.maximum(ends - 1, ends - self.sizes) // rows


def _stacked(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["embedding"].to_numpy()).astype(np.float64)


def _search(queries: pd.DataFrame, shard: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The nearest entries in the visited cells of one shard."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if shard.empty:
        return found[0]
    vectors, ids, cells = _stacked(shard), shard["vec_id"].to_numpy(), shard["cell"].to_numpy()
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries.iloc[at:at + QUERIES_AT_ONCE]
        asked, query_ids = _stacked(block), block["vec_id"].to_numpy()
        visited = np.unpackbits(np.stack([np.frombuffer(v, np.uint8) for v in block["visited"]]), axis=1)[:, cells]
        rough = np.where((visited == 1) & (ids != query_ids[:, None]), asked @ vectors.T, -np.inf)
        for query_id, query, row in zip(query_ids, asked, rough, strict=True):
            # The last digits of a matrix product depend on the place in it, so what comes close is measured again.
            least = np.partition(row, -nearest)[-nearest] if len(row) > nearest else -np.inf
            near = np.flatnonzero((row >= least - 1e-12 * longest * np.sqrt(query @ query)) & (row > -np.inf))
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:nearest]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found[1:] or found)


def _true_neighbours(entries: DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """``(query, cell)``: where the nearest entries of a few queries lie, from a comparison with all."""
    shared = entries.sparkSession.sparkContext.broadcast((queries["vec_id"].to_numpy(), _stacked(queries)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, asked = shared.value
        scores, cells = np.empty((len(own), 0)), np.empty((len(own), 0), np.int64)
        for batch in batches:
            if len(batch):
                new = np.where(batch["vec_id"].to_numpy() != own[:, None], asked @ _stacked(batch).T, -np.inf)
                scores = np.hstack([scores, new])
                cells = np.hstack([cells, np.broadcast_to(batch["cell"].to_numpy(), new.shape)])
                best = np.argsort(-scores, axis=1)[:, :nearest]
                scores, cells = np.take_along_axis(scores, best, 1), np.take_along_axis(cells, best, 1)
        yield pd.DataFrame({"query": np.repeat(np.arange(len(own)), scores.shape[1]), "cell": cells.ravel(),
                            "score": scores.ravel()})

    found = entries.select("vec_id", "embedding", "cell").mapInPandas(compare, "query int, cell int, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.where(F.col("score") > float("-inf")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= nearest).select("query", "cell").toPandas()


def _enough(index: MultiIndex, entries: DataFrame, nearest: int, recall: float) -> int:
    """How many vectors a query must visit to find the share ``recall`` of its neighbours on average."""
    asked = entries.where("query").select("vec_id", "embedding")
    measured = F.pmod(F.xxhash64(F.lit("measured"), "vec_id"), F.lit(max(asked.count(), 1))) < MEASURED
    queries = asked.where(measured).toPandas()
    if queries.empty:
        return int(index.sizes.sum())
    true = _true_neighbours(entries, queries, nearest)
    before = np.stack([index.before(query) for query in _stacked(queries)])
    needed = np.sort(before[true["query"], true["cell"]])
    return max(nearest, int(needed[math.ceil(recall * len(needed)) - 1])) + 1 if len(needed) else nearest + 1


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``nearest`` vectors of each query by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``queries`` holds are
    searched for among all others, and about the share ``recall`` of their true neighbours is
    found.  Ties go to the smaller id.  Rows without an
    id, unusable vectors and those of another length than most take no part; of
    rows that repeat an id one counts.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    usable_ = vectors.select("vec_id", "embedding", queries.alias("query")).where(
        F.col("vec_id").isNotNull() & usable("embedding"))
    size, rows = usable_.agg(F.mode(F.size("embedding"), True), F.count("*")).first()
    if not rows:
        return spark.createDataFrame([], schema)
    usable_ = usable_.where(F.size("embedding") == size).dropDuplicates(["vec_id"])
    in_sample = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(rows)) < SAMPLE
    sample = usable_.where(in_sample).orderBy("vec_id").select("embedding").toPandas()
    index = MultiIndex(_stacked(sample if len(sample) else usable_.limit(1).toPandas()))
    books = spark.sparkContext.broadcast(index)

    @F.pandas_udf("int")
    def cell(embeddings: pd.Series) -> pd.Series:
        return pd.Series(books.value.cells(np.stack(embeddings.to_numpy()).astype(np.float64)))

    entries = settled(usable_.withColumn("cell", cell("embedding")))
    for place, count in entries.groupBy("cell").count().collect():
        index.sizes[place] = count
    least = _enough(index, entries, nearest, recall)
    first, last = index.shards(max(SHARD_NUMBERS // size, 1))
    filled = spark.sparkContext.broadcast((index, first, last))

    @F.pandas_udf("visited binary, shards array<int>")
    def route(embeddings: pd.Series) -> pd.DataFrame:
        index, first, last = filled.value
        out = []
        for embedding in embeddings:
            visited = index.visited(np.asarray(embedding, np.float64), least)
            held = visited & (index.sizes > 0)
            # Shards are runs of cells: count where runs of visited ones begin and end.
            change = np.bincount(first[held], minlength=last[-1] + 2) - np.bincount(last[held] + 1, minlength=last[-1] + 2)
            out.append((np.packbits(visited).tobytes(), np.flatnonzero(np.cumsum(change))))
        return pd.DataFrame(out, columns=["visited", "shards"])

    def dealt(parts: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), parts).cast("int")

    asked = settled(entries.where("query").select("vec_id", "embedding", route("embedding").alias("to")))
    # Columns of their own, since entries and queries meet again below.
    asked = asked.select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"), "to.visited",
                         F.explode("to.shards").alias("shard"))
    blocks = settled(asked.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks")))
    left = asked.join(sized(blocks), "shard").withColumn("block", dealt(F.col("blocks")))

    @F.pandas_udf("int")
    def shard(cells: pd.Series, numbers: pd.Series) -> pd.Series:
        _, first, last = filled.value
        return pd.Series(first[cells] + numbers.to_numpy() % (last[cells] - first[cells] + 1))

    right = entries.select("vec_id", "embedding", "cell", shard("cell", F.xxhash64("vec_id")).alias("shard")).join(
        sized(blocks), "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = left.select("shard", "block", "vec_id", "embedding", "visited").groupBy("shard", "block").cogroup(
        right.select("shard", "block", "vec_id", "embedding", "cell").groupBy("shard", "block")).applyInPandas(
        lambda q, s: _search(q, s, nearest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
