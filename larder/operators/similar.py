"""Pairs of sets that share most of their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, members: str, over: int = 3, under: int = 4) -> DataFrame:
    """``(one, other, shared)``: pairs of distinct sets whose shared members are at least
    ``over`` in ``under`` of all members of both.  Exact; ``one`` < ``other`` as sorted arrays.

    ``sets`` has the column ``members``, an array without repeats; repeated and empty sets
    count once and never.  Two similar sets must share one of their rarest members, so
    each set is only listed under those (prefix filtering: Chaudhuri, Ganti and Kaushik,
    "A primitive operator for similarity joins", ICDE 2006).  A common word thus brings
    together only the few sets that have hardly anything rarer.
    """
    distinct = sets.select(F.array_sort(members).alias("set")).where(F.size("set") > 0).distinct()
    listed = distinct.select("set", F.explode("set").alias("member"))
    frequency = listed.groupBy("member").agg(F.count("*").alias("n"))
    by_rarity = listed.join(frequency, "member").groupBy("set").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "member"))), lambda m: m["member"]).alias("ranked"))
    # At least this many members are shared with any similar set; all but one of them may rank last.
    needed = F.expr(f"cast(ceil(size(set) * {over} / {under}) AS INT)")
    prefixes = by_rarity.withColumn("prefix", F.slice(
        "ranked", F.lit(1), F.size("set") - needed + 1)).select("set", "prefix", F.explode("prefix").alias("member"))
    one = prefixes.select("member", F.col("set").alias("one"), F.col("prefix").alias("prefix_one"))
    other = prefixes.select("member", F.col("set").alias("other"), F.col("prefix").alias("prefix_other"))
    sizes = (F.size("one") * under >= F.size("other") * over) & (F.size("other") * under >= F.size("one") * over)
    # A pair that meets under several members counts under the rarest.
    first = F.get(F.array_intersect("prefix_one", "prefix_other"), F.lit(0)) == F.col("member")
    pairs = one.join(other, "member").where((F.col("one") < F.col("other")) & sizes & first)
    found = pairs.select("one", "other", F.size(F.array_intersect("one", "other")).cast("long").alias("shared"))
    return found.where(F.col("shared") * under >= (F.size("one") + F.size("other") - F.col("shared")) * over)
