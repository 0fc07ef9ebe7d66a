"""Curation jobs: raw tables in, curated tables out.

Each single-table job reads raw rows, snapshots them, applies one transform,
overwrites its curated table with the declared types and snapshots what it
wrote (see :mod:`larder.jobs.runner`).  The two curation jobs chain them:

* :func:`curate_menus_job` builds the curated menu archive: item purge against
  dishes, page purge against menus, item purge against the surviving pages,
  date retyping and enrichment, and the three-way menu split.
* :func:`curate_reviews_job` is the daily review-side refresh: cleaned
  business names, friend edges and elite years, then user profiles once those
  three have been written.

A run without a target writes to a new folder (:func:`larder.session.run_folder`),
so jobs never get in each other's way; a given target is replaced, so a job
stopped half-way is recovered by running it again.  Raw inputs are only read.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.jobs.runner import Snapshots, now_utc, row_counts, run_table_job, take_slice
from larder.operators import enrich, integrity, normalize
from larder.plans.curated import CURATED_DIR_KEY, CURATED_VIEWS_SQL, Archive, ReviewSite
from larder.session import ensure_checkpoint_dir, run_folder
from larder.sources import sinks
from larder.sources.tables import load_table


def default_snapshots(target: str, run_time: dt.datetime | None = None) -> Snapshots:
    """Snapshots beside the table that a job writes."""
    return Snapshots(f"{posixpath.dirname(target.rstrip('/'))}/_snapshots", run_time or now_utc())


# ---------------------------------------------------------------------------
# Single-table jobs.


class TableJob(NamedTuple):
    """What a single-table job reads, does and writes."""

    table: str
    schema: T.StructType
    source: Callable[[SparkSession, str], DataFrame]
    transform: Callable[[DataFrame], DataFrame]


TABLE_JOBS = {
    "dish_range_job": TableJob(
        "dish", schemas.CURATED_DISH, lambda s, root: Archive(s, root).raw_dish, enrich.with_price_range),
    "menu_enrich_job": TableJob(
        "menu_enriched", schemas.MENU_ENRICHED, lambda s, root: Archive(s, root).raw_menu, enrich.enrich_menu),
    "menu_page_orientation_job": TableJob(
        "menu_page", schemas.CURATED_MENU_PAGE, lambda s, root: Archive(s, root).pages_purged, enrich.with_orientation),
    "business_name_job": TableJob(
        "business", schemas.CURATED_BUSINESS, lambda s, root: ReviewSite(s, root).raw_business, enrich.with_clean_name),
    "elite_years_job": TableJob(
        "elite", schemas.ELITE, lambda s, root: ReviewSite(s, root).users, normalize.elite_years),
    "friend_edges_job": TableJob(
        "friend", schemas.FRIEND, lambda s, root: ReviewSite(s, root).users, normalize.friend_edges),
}


def table_job(spark: SparkSession, root: str, name: str, target: str | None = None,
              snapshots: Snapshots | None = None) -> DataFrame:
    """Run the single-table job ``name`` and return the table that it wrote."""
    job = TABLE_JOBS[name]
    target = target or f"{run_folder(spark, root)}/{job.table}"
    return run_table_job(job.source(spark, root), job.transform, target, job.schema, label=job.table,
                         snapshots=snapshots or default_snapshots(target))


def table_job_trial(spark: SparkSession, root: str, name: str, n: int, target: str | None = None,
                    order_by: str | None = None) -> tuple[int, DataFrame]:
    """Run the job ``name`` on ``n`` rows into a preview target: rows taken, and the table written.

    A preview never writes the curated tables in use (``larder.curated.dir``).
    """
    job = TABLE_JOBS[name]
    target = target or f"{run_folder(spark, root)}/preview/{job.table}"
    refuse_curated(spark, target)
    source = job.source(spark, root)
    if sinks.reads_from(source, target):
        raise sinks.UnsafeOverwrite(f"refusing to overwrite {target}: it is an input of the job")
    ensure_checkpoint_dir(spark)
    # Stored, so that the rows counted are the rows transformed.
    taken = take_slice(source, n, order_by).checkpoint(eager=True)
    return taken.count(), run_table_job(taken, job.transform, target, job.schema, label=job.table)


def table_job_trials(spark: SparkSession, root: str, n: int = 100, n_friends: int = 50) -> DataFrame:
    """Trial run of every single-table job: rows taken and rows written, per job."""
    rows = []
    for name in TABLE_JOBS:
        taken, written = table_job_trial(spark, root, name, n_friends if name == "friend_edges_job" else n)
        rows.append((name, taken, written.count()))
    return spark.createDataFrame(rows, "job string, input_rows bigint, output_rows bigint")


def dish_range_job(spark: SparkSession, root: str, target: str | None = None,
                   snapshots: Snapshots | None = None) -> DataFrame:
    """Dish table plus ``range``, the spread between highest and lowest price."""
    return table_job(spark, root, "dish_range_job", target, snapshots)


def refuse_curated(spark: SparkSession, target: str) -> None:
    """Stop a trial run from writing into the curated tables that queries read."""
    curated = spark.conf.get(CURATED_DIR_KEY, None)
    if curated and sinks.same_place(spark, curated, target):
        raise sinks.UnsafeOverwrite("a preview must not write a curated table")


def dish_range_preview(spark: SparkSession, root: str, n: int = 100,
                       order_by: str | None = None, target: str | None = None) -> DataFrame:
    """Trial run of the dish range job on ``n`` rows, written to a preview target."""
    return table_job_trial(spark, root, "dish_range_job", n, target, order_by)[1]


def menu_page_orientation_job(spark: SparkSession, root: str, target: str | None = None,
                              snapshots: Snapshots | None = None) -> DataFrame:
    """Pages of existing menus, labelled vertical, horizontal or N/A."""
    return table_job(spark, root, "menu_page_orientation_job", target, snapshots)


def menu_enrich_job(spark: SparkSession, root: str, target: str | None = None,
                    snapshots: Snapshots | None = None) -> DataFrame:
    """Menus with a calendar date and dishes per page: the table the split reads."""
    return table_job(spark, root, "menu_enrich_job", target, snapshots)


def business_name_job(spark: SparkSession, root: str, target: str | None = None,
                      snapshots: Snapshots | None = None) -> DataFrame:
    """Businesses plus ``newname``, the name without outer double quotes."""
    return table_job(spark, root, "business_name_job", target, snapshots)


def friend_edges_job(spark: SparkSession, root: str, target: str | None = None,
                     snapshots: Snapshots | None = None) -> DataFrame:
    """One directed edge per token of each user's friend list."""
    return table_job(spark, root, "friend_edges_job", target, snapshots)


def elite_years_job(spark: SparkSession, root: str, target: str | None = None,
                    snapshots: Snapshots | None = None) -> DataFrame:
    """One row per token of each user's elite-years list, as an integer year."""
    return table_job(spark, root, "elite_years_job", target, snapshots)


def user_profile_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every user column except the friend list."""
    r = ReviewSite(spark, root)
    out = target or f"{run_folder(spark, root)}/user_profile"
    sinks.overwrite_table(normalize.user_profile(r.users), out, schemas.USER_PROFILE)
    return spark.read.parquet(out)


def _split_job(spark: SparkSession, root: str, name: str, split, schema,
               target: str | None) -> DataFrame:
    enriched = menu_enrich_job(spark, root)
    out = target or f"{run_folder(spark, root)}/{name}"
    sinks.overwrite_table(split(enriched), out, schema)
    return spark.read.parquet(out)


def split_menu_core_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the curated menu table: the menu's own columns, ``date1`` as ``date``."""
    return _split_job(spark, root, "menu", normalize.split_menu_core, schemas.CURATED_MENU, target)


def split_menu_location_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the location table: menu id, location and location type."""
    return _split_job(spark, root, "location", normalize.split_menu_location, schemas.LOCATION, target)


def split_menu_currency_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the currency table: menu id, currency and currency symbol."""
    return _split_job(spark, root, "currency", normalize.split_menu_currency, schemas.CURRENCY, target)


def promote_staged_table(spark: SparkSession, root: str, staged: str | None = None,
                         final: str | None = None) -> DataFrame:
    """Copy the staged dish table to its final location, replacing it.

    Stages the dish table with :func:`dish_range_job` when no staged location
    is given.
    """
    if staged is None:
        staged = f"{run_folder(spark, root)}/staged_dish"
        dish_range_job(spark, root, target=staged)
    final = final or f"{run_folder(spark, root)}/dish"
    return sinks.promote_table(spark, staged, final)


def stage_snapshot(spark: SparkSession, root: str, snapshot_root: str | None = None,
                   run_time: dt.datetime | None = None, label: str = "dish") -> DataFrame:
    """Dump the raw dish rows as JSON lines and read the snapshot back."""
    dish = Archive(spark, root).raw_dish
    where = snapshot_root or run_folder(spark, root)
    path = sinks.write_snapshot(dish, where, run_time or now_utc(), label)
    return sinks.read_snapshot(spark, path, dish.schema)


def review_load(spark: SparkSession, root: str, target: str | None = None,
                quarantine: str | None = None) -> DataFrame:
    """Load raw reviews into the curated review table, one row per review_id.

    Every input file must match the declared review schema.  Reviews without a
    rating go to a quarantine table instead, once per review_id.
    """
    raw = load_table(spark, root, "review")
    base = run_folder(spark, root)
    out = target or f"{base}/review"
    held = quarantine or f"{base}/review_quarantine"
    rated = enrich.once_per_key(raw.where(F.col("stars").isNotNull()), "review_id")
    unrated = enrich.once_per_key(raw.where(F.col("stars").isNull()), "review_id")
    sinks.overwrite_table(unrated, held, schemas.REVIEW)
    sinks.overwrite_table(rated, out, schemas.REVIEW)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Multi-table curation jobs.


def curate_menus_job(spark: SparkSession, root: str, target_root: str | None = None,
                     snapshots: Snapshots | None = None) -> DataFrame:
    """Build the six curated archive tables; returns rows written per table.

    Order: dish, then the item purge against dishes, the page purge against
    menus (written as the curated pages), and the item purge against the
    written pages; the menu is enriched once and split three ways.
    """
    base = (target_root or run_folder(spark, root)).rstrip("/")
    snaps = snapshots or default_snapshots(f"{base}/dish")
    a = Archive(spark, root)
    paths = {name: f"{base}/{name}" for name in ("dish", "menu", "location", "currency", "menu_page", "menu_item")}

    dish_range_job(spark, root, target=paths["dish"], snapshots=snaps)
    items_with_dish = integrity.purge_orphans(a.raw_items, a.raw_dish, "dish_id", "id")
    menu_page_orientation_job(spark, root, target=paths["menu_page"], snapshots=snaps)
    written_pages = spark.read.parquet(paths["menu_page"])
    items = integrity.purge_orphans(items_with_dish, written_pages, "menu_page_id", "id",
                                    keys_from=a.raw_items)
    run_table_job(items, lambda df: df, paths["menu_item"], schemas.MENU_ITEM,
                  label="menu_item", snapshots=None)

    enriched = menu_enrich_job(spark, root, snapshots=snaps)
    sinks.overwrite_table(normalize.split_menu_core(enriched), paths["menu"], schemas.CURATED_MENU)
    sinks.overwrite_table(normalize.split_menu_location(enriched), paths["location"], schemas.LOCATION)
    sinks.overwrite_table(normalize.split_menu_currency(enriched), paths["currency"], schemas.CURRENCY)
    return row_counts(spark, paths)


def curate_reviews_job(spark: SparkSession, root: str, target_root: str | None = None,
                       snapshots: Snapshots | None = None) -> DataFrame:
    """Daily review-side refresh; returns rows written per table.

    Business names, friend edges and elite years are written first; user
    profiles only after all three succeeded (an error in any of them stops
    the job before the profiles are touched).
    """
    base = (target_root or run_folder(spark, root)).rstrip("/")
    snaps = snapshots or default_snapshots(f"{base}/business")
    paths = {name: f"{base}/{name}" for name in ("business", "friend", "elite", "user_profile")}
    business_name_job(spark, root, target=paths["business"], snapshots=snaps)
    friend_edges_job(spark, root, target=paths["friend"], snapshots=snaps)
    elite_years_job(spark, root, target=paths["elite"], snapshots=snaps)
    user_profile_job(spark, root, target=paths["user_profile"])
    return row_counts(spark, paths)


# What each job writes, restated in SQL over the raw tables.
DISH_RANGE_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_dish"
MENU_PAGE_ORIENTATION_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_page"
MENU_ENRICH_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM menu_enriched"
BUSINESS_NAME_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_business"
FRIEND_EDGES_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM friend"
ELITE_YEARS_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM elite"
USER_PROFILE_JOB_SQL = CURATED_VIEWS_SQL + "SELECT * FROM user_profile"
SPLIT_MENU_CORE_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_menu"
SPLIT_MENU_LOCATION_SQL = CURATED_VIEWS_SQL + "SELECT * FROM location"
SPLIT_MENU_CURRENCY_SQL = CURATED_VIEWS_SQL + "SELECT * FROM currency"
PROMOTE_STAGED_TABLE_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_dish"
STAGE_SNAPSHOT_SQL = "SELECT * FROM dish"
REVIEW_LOAD_SQL = CURATED_VIEWS_SQL + "SELECT * FROM rated_review"

CURATE_MENUS_JOB_SQL = CURATED_VIEWS_SQL + """
SELECT 'dish' AS table_name, count(*) AS row_count FROM cur_dish
UNION ALL SELECT 'menu', count(*) FROM cur_menu
UNION ALL SELECT 'location', count(*) FROM location
UNION ALL SELECT 'currency', count(*) FROM currency
UNION ALL SELECT 'menu_page', count(*) FROM cur_page
UNION ALL SELECT 'menu_item', count(*) FROM cur_item
"""

CURATE_REVIEWS_JOB_SQL = CURATED_VIEWS_SQL + """
SELECT 'business' AS table_name, count(*) AS row_count FROM cur_business
UNION ALL SELECT 'friend', count(*) FROM friend
UNION ALL SELECT 'elite', count(*) FROM elite
UNION ALL SELECT 'user_profile', count(*) FROM user_profile
"""
