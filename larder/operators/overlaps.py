"""Which groups share the most members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import meetings
from larder.operators.ranking import top_k_per_group


def most_shared(members: DataFrame, group: str, member: str, k: int, heavy: int = 10) -> DataFrame:
    """``(group, rank, other, shared)``: the ``k`` groups with which each shares the most members.

    ``members`` has distinct ``(group, member)``; ties go to the smaller ``other``.  Pairs of
    groups are listed through their common members within tasks, which return the best only
    (see :mod:`larder.operators.meetings`), except through the ``heavy`` members
    of most groups, who alone would pair up nearly everything.  Those are kept as a mask per
    group, and what two masks share is counted in bits.  Groups that only heavy members
    connect are found per mask: of the at most ``2^heavy`` masks, each needs only its
    best ``k + 1`` groups, as one may be the group itself.
    """
    # Numbers that rise with the names stand for the groups until the end.
    groups = meetings.numbered(members, group, "_one")
    members = members.where(F.col(member).isNotNull()).join(groups, group).select("_one", member)
    of_member = members.groupBy(member).agg(F.count("*").alias("_n"))
    busiest = [r[0] for r in of_member.orderBy(F.desc("_n"), member).limit(heavy).collect()]
    bits = F.create_map(*[F.lit(x) for i, m in enumerate(busiest) for x in (m, 1 << i)]) if busiest else F.create_map().cast("map<string,int>")
    bit = F.coalesce(F.try_element_at(bits, F.col(member)), F.lit(0))
    masks = members.groupBy("_one").agg(F.bit_or(bit).alias("_mask")).checkpoint()
    light = members.where(bit == 0).join(meetings.numbered(of_member, member, "via"), member).join(masks, "_one").select(
        "via", F.col("_one").alias("one"), F.col("_mask").cast("long").alias("mask")).checkpoint()
    both = meetings.meet(light, light.withColumnRenamed("one", "other"), meetings.best_of(k), meetings.BEST,
                         without=masks.select(F.col("_one").alias("one"), F.col("_one").alias("other"))).toDF("_one", "_other", "shared")

    held = masks.where("_mask > 0")
    best = [F.desc("shared"), F.asc("_other")]
    first = top_k_per_group(held.select("_mask", F.col("_one").alias("_other")), ["_mask"], [F.asc("_other")], k + 1, spread_by="_other").drop("rank")
    kinds = held.select("_mask").distinct().withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(max(0, len(busiest) - 1))))).where(
        F.expr("shiftright(_mask, _bit) & 1 = 1"))
    meeting = kinds.join(kinds.select("_bit", F.col("_mask").alias("_mask_other")), "_bit").select("_mask", "_mask_other").distinct()
    nearest = top_k_per_group(meeting.join(first.withColumnRenamed("_mask", "_mask_other"), "_mask_other").select(
        "_mask", "_other", F.bit_count(F.col("_mask").bitwiseAND(F.col("_mask_other"))).cast("long").alias("shared")),
        ["_mask"], best, k + 1, spread_by="_other").drop("rank")
    through_heavy = held.join(nearest, "_mask").where("_one != _other").select("_one", "_other", "shared")
    all_found = both.unionByName(through_heavy).groupBy("_one", "_other").agg(F.max("shared").alias("shared"))
    ranked = top_k_per_group(all_found, ["_one"], best, k, spread_by="_other")
    return ranked.join(groups, "_one").join(groups.toDF("other", "_other"), "_other").select(group, "rank", "other", "shared")
