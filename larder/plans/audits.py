"""Integrity audits, purges and load profiles of the raw tables.

These are the checks run before and during curation: duplicate keys,
orphaned rows, the purges that remove orphans, and a per-column profile of
every raw table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.operators import enrich, integrity
from larder.plans.curated import CURATED_VIEWS_SQL, Archive
from larder.sources.tables import read_table


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids of the four archive tables, so duplicates show."""
    a = Archive(spark, root)
    return integrity.audit_duplicate_keys(
        {"dish": a.raw_dish, "menu": a.raw_menu, "menu_item": a.raw_items, "menu_page": a.raw_pages}
    )


AUDIT_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_ids, "
    f"count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS duplicate_rows "
    f"FROM {t}"
    for t in ("dish", "menu", "menu_item", "menu_page")
)


def purge_items_without_dish(spark: SparkSession, root: str) -> DataFrame:
    """Raw items left after removing those whose dish does not exist."""
    return Archive(spark, root).items_dish_purged


PURGE_ITEMS_WITHOUT_DISH_SQL = CURATED_VIEWS_SQL + "SELECT * FROM items_dish_purged"


def purge_pages_without_menu(spark: SparkSession, root: str) -> DataFrame:
    """Raw pages left after removing those whose menu does not exist."""
    return Archive(spark, root).pages_purged


PURGE_PAGES_WITHOUT_MENU_SQL = CURATED_VIEWS_SQL + "SELECT * FROM pages_purged"


def purge_items_without_page(spark: SparkSession, root: str) -> DataFrame:
    """Items left after the dish purge and a purge against the surviving pages."""
    return Archive(spark, root).items


PURGE_ITEMS_WITHOUT_PAGE_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_item"


def menu_retype_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw menus with the timestamp replaced by its UTC calendar date ``date1``."""
    return enrich.retype_menu_date(Archive(spark, root).raw_menu)


MENU_RETYPE_DATE_SQL = CURATED_VIEWS_SQL + (
    "SELECT * EXCLUDE (dishes_per_page) FROM menu_enriched"
)


def items_missing_dish(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw item naming a dish that the dish table lacks."""
    a = Archive(spark, root)
    return integrity.missing_parent_report(a.raw_items, a.raw_dish, "dish_id", "id")


def pages_missing_menu(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw page pointing to a menu that the menu table lacks."""
    a = Archive(spark, root)
    return integrity.missing_parent_report(a.raw_pages, a.raw_menu, "menu_id", "id")


def pages_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw pages that no raw item points to."""
    a = Archive(spark, root)
    pages = integrity.unreferenced(a.raw_pages, a.raw_items, "id", "menu_page_id")
    return pages.select(F.lit(None).cast("bigint").alias("menu_page_id"), "id")


def _profiled(field: T.StructField) -> Column:
    """A value as text that is equal for equal values; long texts by their digest."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 is no value of its own
    text = value.cast("string")
    return F.when(F.length(text) > 64, F.sha2(text, 256)).otherwise(text) if isinstance(field.dataType, T.StringType) else text


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of ``df``.

    Rows become (column, value) pairs that are counted per value and then per
    column, so equal values are combined before any shuffle and no row is
    shuffled as a whole.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _profiled(f).alias("value")) for f in df.schema.fields])).alias("c"))
    values = cells.groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    # A table without rows still has its columns.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return F.broadcast(columns).join(found, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_count", "distinct_count")])


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the seven raw tables: rows, NULLs and distinct values."""
    parts = [column_profile(read_table(spark, root, name), name) for name in schemas.RAW]
    return reduce(DataFrame.unionByName, parts)


RAW_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count FROM {t}"
    for t, schema in schemas.RAW.items()
    for f in schema.fields
)
