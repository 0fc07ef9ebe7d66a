"""Linking menus to businesses by name.

Menus name their venue in ``place``; businesses carry a cleaned ``newname``.
Both sides are free text, so the exact link compares upper-cased names
(full Unicode case mapping, no trimming, NULL never matching).  Names repeat
on both sides (chains, copies), so a link is many-to-many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import columns as C


def upper_name_join(menus: DataFrame, businesses: DataFrame,
                    place: str = "place", name: str = "newname") -> DataFrame:
    """Every (menu row, business row) pair whose names match regardless of case."""
    left = menus.withColumn("_link", C.upper_key(place))
    right = businesses.withColumn("_link", C.upper_key(name))
    return left.join(right, "_link", "inner").drop("_link")


def pair_correlation(menus: DataFrame, businesses: DataFrame, x: str, y: str,
                     place: str = "place", name: str = "newname") -> DataFrame:
    """Pair count and Pearson correlation of ``x`` (menu) and ``y`` (business)
    over all name-matched pairs, without building the pairs.

    Each side is reduced to per-name moments (count, sum, sum of squares);
    pair moments follow from products of the two sides, so a chain name shared
    by many menus and businesses costs one row per side.  The correlation is
    NULL for fewer than two pairs or a constant variable.
    """
    left = (
        menus.where(F.col(x).isNotNull())
        .groupBy(C.upper_key(place).alias("_link"))
        .agg(F.count(F.lit(1)).alias("cm"), F.sum(F.col(x).cast("double")).alias("sx"),
             F.sum(F.col(x).cast("double") ** 2).alias("sxx"))
    )
    right = (
        businesses.where(F.col(y).isNotNull())
        .groupBy(C.upper_key(name).alias("_link"))
        .agg(F.count(F.lit(1)).alias("cb"), F.sum(F.col(y).cast("double")).alias("sy"),
             F.sum(F.col(y).cast("double") ** 2).alias("syy"))
    )
    joined = left.join(right, "_link", "inner")
    m = joined.agg(
        F.sum(F.col("cm") * F.col("cb")).alias("n"),
        F.sum(F.col("sx") * F.col("cb")).alias("sx"),
        F.sum(F.col("sy") * F.col("cm")).alias("sy"),
        F.sum(F.col("sx") * F.col("sy")).alias("sxy"),
        F.sum(F.col("sxx") * F.col("cb")).alias("sxx"),
        F.sum(F.col("syy") * F.col("cm")).alias("syy"),
    )
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # Relative tolerance: a variance that is rounding noise means a constant.
    tiny_x = vx <= F.lit(1e-12) * F.greatest(F.col("sxx"), F.lit(1.0))
    tiny_y = vy <= F.lit(1e-12) * F.greatest(F.col("syy"), F.lit(1.0))
    corr = F.when((F.coalesce(F.col("n"), F.lit(0)) < 2) | tiny_x | tiny_y, F.lit(None)).otherwise(
        cov / F.sqrt(vx * vy)
    )
    return m.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs"),
        corr.cast("double").alias("correlation"),
    )


def _deletions(key: str) -> Column:
    """The key itself and every string made by deleting one of its characters."""
    return F.array_union(
        F.array(F.col(key)),
        F.expr(f"transform(sequence(1, length({key})), i -> concat(substring({key}, 1, i - 1), substring({key}, i + 1)))"),
    )


def resolve_names(menus: DataFrame, businesses: DataFrame, min_fuzzy_length: int = 8) -> DataFrame:
    """Links ``(menu_id, business_id, place, newname, method)`` between menus
    (``menu_id``, ``place``) and businesses (``business_id``, ``newname``).

    ``method`` is 'case' when the names are equal up to case, 'normalized'
    when their loose keys (see :func:`larder.functions.columns.loose_name_key`)
    are equal, and 'one_edit' when the keys of two names of at least
    ``min_fuzzy_length`` characters differ by one inserted, deleted or
    replaced character.  Each (menu, business) pair appears once, with the
    strictest method that links it.

    One-edit candidates are found through deletion variants: two keys within
    one edit share a key or a one-deletion variant, so joining on variants
    finds every candidate without comparing names pairwise.  Only distinct
    keys take part, so repeated chain names cost nothing extra.
    """
    m = menus.where(F.col("place").isNotNull()).select(
        "menu_id", "place", C.loose_name_key("place").alias("_key")).distinct()
    b = businesses.where(F.col("newname").isNotNull()).select(
        "business_id", "newname", C.loose_name_key("newname").alias("_key")).distinct()

    def links(pairs: DataFrame, step: int) -> DataFrame:
        return pairs.select("menu_id", "business_id", F.struct(F.lit(step).alias("step"), "place", "newname").alias("_by"))

    same_case = links(upper_name_join(m.drop("_key"), b.drop("_key")), 0)
    same_key = links(m.where("_key != ''").join(b, "_key"), 1)

    def variants(names: DataFrame, key: str) -> DataFrame:
        keys = names.select(F.col("_key").alias(key)).distinct().where(F.length(key) >= min_fuzzy_length)
        return keys.select(key, F.explode(_deletions(key)).alias("_v"))

    close = (
        variants(m, "_mkey").join(variants(b, "_bkey"), "_v").select("_mkey", "_bkey").distinct()
        .where(F.levenshtein("_mkey", "_bkey") == 1)
    )
    one_edit = links(close.join(m.withColumnRenamed("_key", "_mkey"), "_mkey")
                     .join(b.withColumnRenamed("_key", "_bkey"), "_bkey"), 2)
    strictest = same_case.unionByName(same_key).unionByName(one_edit).groupBy("menu_id", "business_id").agg(
        F.min("_by").alias("_by"))
    methods = F.array(F.lit("case"), F.lit("normalized"), F.lit("one_edit"))
    return strictest.select("menu_id", "business_id", "_by.place", "_by.newname",
                            F.get(methods, F.col("_by.step")).alias("method"))
