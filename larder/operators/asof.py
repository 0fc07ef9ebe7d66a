"""As-of joins: what was known before a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(events: DataFrame, key: str, time: str, values: dict[str, Column], block: Column) -> DataFrame:
    """``(key, time, <values>)``: sums over the key's events before each of its moments.

    Events at the same moment do not see each other; sums over nothing are NULL.
    ``block`` is a coarser time (the year of a day) that rises with ``time``.  Blocks are
    summed first and moments only within their block, so a key with very many
    moments is spread over its blocks instead of filling one task.
    """
    moments = events.withColumn("_block", block).groupBy(key, "_block", time).agg(*[v.alias(n) for n, v in values.items()])
    blocks = moments.groupBy(key, "_block").agg(*[F.sum(n).alias(n) for n in values])
    earlier_blocks = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = blocks.select(key, "_block", *[F.sum(n).over(earlier_blocks).alias(f"_before_{n}") for n in values])
    earlier = Window.partitionBy(key, "_block").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    within = moments.withColumns({n: F.sum(n).over(earlier) for n in values})
    zero = F.lit(0)
    return within.join(before_block, [key, "_block"]).select(key, time, *[
        F.when(F.col(n).isNotNull() | F.col(f"_before_{n}").isNotNull(),
               F.coalesce(n, zero) + F.coalesce(f"_before_{n}", zero)).alias(n) for n in values])
