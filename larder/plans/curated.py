"""The raw and curated layers of both datasets, as lazy DataFrames.

Queries read the curated layer.  Building it here, lazily, lets Catalyst fuse
each query with the curation steps it depends on (pruning unused columns and
pushing filters down to the raw scans) instead of materialising every
curated table first.  The curation jobs in :mod:`larder.jobs` write the same
DataFrames out as tables.

Menu archive lineage::

    dish      -> + range                                  -> dish
    menu      -> date as a date, + dishes_per_page        -> menu, location, currency
    menu_page -> pages of missing menus purged, + orientation -> menu_page
    menu_item -> items of missing dishes purged,
                 then items of purged or missing pages    -> menu_item

Review site lineage::

    business -> + newname (outer quotes removed)          -> business
    user_raw -> friend edges, elite years, user profile

When the session sets ``larder.curated.dir`` to a folder written by the
curation jobs (one folder per table, as ``curate_menus_job`` and
``curate_reviews_job`` write them), the curated tables are read from there
instead of being derived again: on a large archive the purges then run once
per refresh, not once per query.  Raw tables are always read from the table
root.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import enrich, integrity, normalize
from larder.sources.tables import conform, read_table

CURATED_DIR_KEY = "larder.curated.dir"


def _written(spark: SparkSession, name: str, schema) -> DataFrame | None:
    """The curated table ``name`` from ``larder.curated.dir``, if that is set."""
    folder = spark.conf.get(CURATED_DIR_KEY, None)
    if not folder:
        return None
    # Refreshed tables also have a column for the bucket of each row.
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}"), schema, allow_extra=True)


class Archive:
    """The menu archive under one table root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # Raw tables.
    @cached_property
    def raw_dish(self) -> DataFrame:
        return read_table(self.spark, self.root, "dish")

    @cached_property
    def raw_menu(self) -> DataFrame:
        return read_table(self.spark, self.root, "menu")

    @cached_property
    def raw_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "menu_page")

    @cached_property
    def raw_items(self) -> DataFrame:
        return read_table(self.spark, self.root, "menu_item")

    # Curated tables.
    @cached_property
    def dish(self) -> DataFrame:
        written = _written(self.spark, "dish", schemas.CURATED_DISH)
        return written if written is not None else enrich.with_price_range(self.raw_dish)

    @cached_property
    def menu_enriched(self) -> DataFrame:
        # Only an intermediate of the menu split, so it is never stored with the curated tables.
        return enrich.enrich_menu(self.raw_menu)

    @cached_property
    def menu(self) -> DataFrame:
        written = _written(self.spark, "menu", schemas.CURATED_MENU)
        return written if written is not None else normalize.split_menu_core(self.menu_enriched)

    @cached_property
    def location(self) -> DataFrame:
        written = _written(self.spark, "location", schemas.LOCATION)
        return written if written is not None else normalize.split_menu_location(self.menu_enriched)

    @cached_property
    def currency(self) -> DataFrame:
        written = _written(self.spark, "currency", schemas.CURRENCY)
        return written if written is not None else normalize.split_menu_currency(self.menu_enriched)

    @cached_property
    def pages_purged(self) -> DataFrame:
        """Pages whose menu exists (or whose menu_id is NULL)."""
        return integrity.purge_orphans(self.raw_pages, self.raw_menu, "menu_id", "id")

    @cached_property
    def pages(self) -> DataFrame:
        written = _written(self.spark, "menu_page", schemas.CURATED_MENU_PAGE)
        return written if written is not None else enrich.with_orientation(self.pages_purged)

    @cached_property
    def items_dish_purged(self) -> DataFrame:
        """Items whose dish exists (or whose dish_id is NULL)."""
        return integrity.purge_orphans(self.raw_items, self.raw_dish, "dish_id", "id")

    def items_where(self, condition: Column) -> DataFrame:
        """Items that meet ``condition`` and survive both purges: dish first, then page.

        The page purge runs against the purged pages, so removing a menu's
        pages cascades to their items.  The condition comes first, so every scan
        of the items applies it; whether an item is purged depends on it alone.
        """
        written = _written(self.spark, "menu_item", schemas.MENU_ITEM)
        if written is not None:
            return written.where(condition)
        chosen = self.raw_items.where(condition)
        with_dish = integrity.purge_orphans(chosen, self.raw_dish, "dish_id", "id")
        return integrity.purge_orphans(with_dish, self.pages_purged, "menu_page_id", "id", keys_from=chosen)

    @cached_property
    def items(self) -> DataFrame:
        """All items that survive both purges."""
        return self.items_where(F.lit(True))


class ReviewSite:
    """The business review dataset under one table root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def raw_business(self) -> DataFrame:
        return read_table(self.spark, self.root, "business")

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.root, "user_raw")

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.root, "review")

    @cached_property
    def business(self) -> DataFrame:
        written = _written(self.spark, "business", schemas.CURATED_BUSINESS)
        return written if written is not None else enrich.with_clean_name(self.raw_business)

    @cached_property
    def friend(self) -> DataFrame:
        written = _written(self.spark, "friend", schemas.FRIEND)
        return written if written is not None else normalize.friend_edges(self.users)

    @cached_property
    def elite(self) -> DataFrame:
        written = _written(self.spark, "elite", schemas.ELITE)
        return written if written is not None else normalize.elite_years(self.users)

    @cached_property
    def user_profile(self) -> DataFrame:
        written = _written(self.spark, "user_profile", schemas.USER_PROFILE)
        return written if written is not None else normalize.user_profile(self.users)

    @cached_property
    def rated_reviews(self) -> DataFrame:
        """Reviews once per review_id, only those with a rating."""
        return enrich.once_per_key(self.reviews.where(F.col("stars").isNotNull()), "review_id")


# The same layers in SQL over the raw tables, for checking the DataFrame
# plans against an independent engine (DuckDB dialect).  Purges state which
# rows stay; rows that share an id are copies.
CURATED_VIEWS_SQL = """
WITH
cur_dish AS (
    SELECT *, coalesce(highest_price, 0.0) - coalesce(lowest_price, 0.0) AS range
    FROM dish),
menu_enriched AS (
    SELECT id, name, venue, place, event, physical_description, occasion,
           call_number, keywords, language, location, location_type, notes,
           currency, currency_symbol, sponsor, status, page_count, dish_count,
           CAST(timezone('UTC', date) AS DATE) AS date1,
           CASE WHEN dish_count IS NULL OR page_count IS NULL THEN 0.0
                WHEN page_count = 0 THEN NULL
                ELSE CAST(dish_count AS DOUBLE) / page_count END AS dishes_per_page
    FROM menu),
cur_menu AS (
    SELECT id, name, venue, place, event, physical_description, occasion,
           call_number, keywords, language, notes, sponsor, status, page_count,
           dish_count, date1 AS date, dishes_per_page
    FROM menu_enriched),
location AS (SELECT id AS menu_id, location, location_type FROM menu_enriched),
currency AS (SELECT id AS menu_id, currency, currency_symbol FROM menu_enriched),
pages_purged AS (
    SELECT * FROM menu_page WHERE menu_id IS NULL OR menu_id IN (SELECT id FROM menu)),
cur_page AS (
    SELECT *, CASE WHEN full_height > full_width THEN 'vertical'
                   WHEN full_height < full_width THEN 'horizontal'
                   ELSE 'N/A' END AS orientation
    FROM pages_purged),
items_dish_purged AS (
    SELECT * FROM menu_item WHERE dish_id IS NULL OR dish_id IN (SELECT id FROM dish)),
cur_item AS (
    SELECT * FROM items_dish_purged
    WHERE menu_page_id IS NULL OR menu_page_id IN (SELECT id FROM pages_purged)),
cur_business AS (SELECT *, trim(name, '"') AS newname FROM business),
friend AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM user_raw WHERE friends IS NOT NULL),
elite_tokens AS (
    SELECT user_id, unnest(string_split(elite, ',')) AS token
    FROM user_raw WHERE elite IS NOT NULL),
elite AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(token), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(token) AS BIGINT) END AS elite
    FROM elite_tokens),
user_profile AS (
    SELECT user_id, name, review_count, yelping_since, useful, funny, cool, fans,
           elite, average_stars, compliment_hot, compliment_more,
           compliment_profile, compliment_cute, compliment_list, compliment_note,
           compliment_plain, compliment_cool, compliment_funny, compliment_writer,
           compliment_photos
    FROM user_raw),
rated_review AS (
    SELECT DISTINCT * FROM review WHERE stars IS NOT NULL)
"""
