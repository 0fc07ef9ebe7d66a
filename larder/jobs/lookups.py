"""The curated archive stored for lookups, in order of the keys that questions name.

``dish_by_id`` or ``items_for_dish`` over tables in arrival order read every file.  Stored in
order, a table's files each hold a range of keys, and a lookup reads the few that can have
its key.  Point ``larder.curated.dir`` at the target, and the queries use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import schemas
from larder.jobs.runner import row_counts
from larder.plans.curated import Archive
from larder.session import run_folder
from larder.sources import sinks

# Per table: its schema, the key of its lookups, and what spreads rows that share that key.
TABLES = {
    "dish": (schemas.CURATED_DISH, ["id"]),
    "menu": (schemas.CURATED_MENU, ["id"]),
    "location": (schemas.LOCATION, ["menu_id"]),
    "currency": (schemas.CURRENCY, ["menu_id"]),
    "menu_page": (schemas.CURATED_MENU_PAGE, ["menu_id", "id"]),
    "menu_item": (schemas.MENU_ITEM, ["dish_id", "id"]),
}


def archive_lookup_job(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Store the curated archive in order of its keys at a new place; returns rows per table."""
    a = Archive(spark, root)
    rows = {"dish": a.dish, "menu": a.menu, "location": a.location, "currency": a.currency, "menu_page": a.pages, "menu_item": a.items}
    base = (target_root or run_folder(spark, root)).rstrip("/")
    for name, (schema, keys) in TABLES.items():
        sinks.create_sorted_table(rows[name], f"{base}/{name}", keys, schema)
    return row_counts(spark, {name: f"{base}/{name}" for name in TABLES})
