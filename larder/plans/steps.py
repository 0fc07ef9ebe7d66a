"""Single curation steps over whole tables.

Each function applies one building block of the curation (a scan, a join,
an expression, a row transform) to the tables it is used on, and returns the
result lazily, so a step can be inspected or checked on its own.  The
composed queries in :mod:`larder.plans.menus`, :mod:`larder.plans.reviews`
and the jobs in :mod:`larder.jobs` use the same building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import columns as C
from larder.plans.curated import CURATED_VIEWS_SQL, Archive, ReviewSite
from larder.session import run_folder
from larder.sources import sinks
from larder.sources.tables import conform, load_table, read_query, typed

# ---------------------------------------------------------------------------
# Sources and sinks.


def read_dish_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw dish table, each of its files checked against the declared schema."""
    return load_table(spark, root, "dish")


READ_DISH_TABLE_SQL = "SELECT * FROM dish"


def dish_query_input(spark: SparkSession, root: str) -> DataFrame:
    """A SQL query's result used as pipeline input: dishes with a name."""
    return read_query(
        spark, "SELECT * FROM {dish} WHERE name IS NOT NULL", dish=Archive(spark, root).raw_dish
    )


DISH_QUERY_INPUT_SQL = "SELECT * FROM dish WHERE name IS NOT NULL"


def conformed_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Curated business rows typed and ordered by the declared schema."""
    return conform(ReviewSite(spark, root).business, schemas.CURATED_BUSINESS)


CONFORMED_BUSINESSES_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_business"


def typed_elite_years(spark: SparkSession, root: str) -> DataFrame:
    """Elite years, given as text, as the whole numbers that the elite table declares.

    Tokens that are no number are left out; a number that the column cannot hold is an error.
    """
    users = ReviewSite(spark, root).users
    tokens = users.select("user_id", F.explode(C.split_all("elite")).alias("token"))
    years = tokens.select("user_id", F.trim("token").alias("elite")).where(F.col("elite").rlike("^[0-9]+$"))
    return typed(years, schemas.ELITE)


TYPED_ELITE_YEARS_SQL = CURATED_VIEWS_SQL + """
SELECT user_id, CAST(trim(token) AS BIGINT) AS elite FROM elite_tokens WHERE regexp_full_match(trim(token), '[0-9]+')
"""


def create_location_table(spark: SparkSession, root: str) -> DataFrame:
    """Stores the location split as a new table (never replacing one) and
    reads it back.  Each run creates its own folder."""
    target = f"{run_folder(spark, root)}/location"
    sinks.create_table(Archive(spark, root).location, target, schemas.LOCATION)
    return spark.read.parquet(target)


CREATE_LOCATION_TABLE_SQL = CURATED_VIEWS_SQL + "SELECT * FROM location"

# ---------------------------------------------------------------------------
# Projections, joins and aggregates.


def menu_locations(spark: SparkSession, root: str) -> DataFrame:
    """Menu id (renamed from id), location and location type of every menu."""
    return Archive(spark, root).location


MENU_LOCATIONS_SQL = CURATED_VIEWS_SQL + "SELECT * FROM location"


def item_dish_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Raw items and dishes matched on dish id, keeping unmatched rows of both.

    Written as a left join of the items plus the dishes no item names, with
    the items' dish ids reduced to distinct values first: a dish named by a
    large share of all items then neither sits in one join partition nor
    needs a full outer join, which adaptive execution cannot split.
    """
    a = Archive(spark, root)
    dish = a.raw_dish.select(F.col("id").alias("dish_row_id"), F.col("name").alias("dish_name"))
    items = a.raw_items.select(F.col("id").alias("item_id"), "dish_id")
    left = items.join(dish, items["dish_id"] == dish["dish_row_id"], "left")
    used = items.where(F.col("dish_id").isNotNull()).select(F.col("dish_id").alias("_used")).distinct()
    unmatched = dish.join(used, dish["dish_row_id"] == used["_used"], "left_anti").select(
        F.lit(None).cast("bigint").alias("item_id"), F.lit(None).cast("bigint").alias("dish_id"),
        "dish_row_id", "dish_name",
    )
    return left.select("item_id", "dish_id", "dish_row_id", "dish_name").unionByName(unmatched)


ITEM_DISH_FULL_JOIN_SQL = """
SELECT i.id AS item_id, i.dish_id, d.id AS dish_row_id, d.name AS dish_name
FROM menu_item i FULL OUTER JOIN dish d ON i.dish_id = d.id
"""


def distinct_dish_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each dish id once (NULL once if present), to compare with the row count."""
    return Archive(spark, root).raw_dish.select("id").distinct()


DISTINCT_DISH_IDS_SQL = "SELECT DISTINCT id FROM dish"

# ---------------------------------------------------------------------------
# Expressions at their use sites.


def upper_places(spark: SparkSession, root: str) -> DataFrame:
    """Menu places upper-cased with full Unicode case mapping."""
    menu = Archive(spark, root).raw_menu
    return menu.select("id", "place", C.upper_key("place").alias("place_upper"))


UPPER_PLACES_SQL = "SELECT id, place, replace(upper(place), 'ẞ', 'SS') AS place_upper FROM menu"


def stripped_business_names(spark: SparkSession, root: str) -> DataFrame:
    """Business names without leading and trailing double quotes."""
    return ReviewSite(spark, root).business.select("business_id", "name", "newname")


STRIPPED_BUSINESS_NAMES_SQL = "SELECT business_id, name, trim(name, '\"') AS newname FROM business"


def friend_token_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's friend list split at every comma, empty tokens kept."""
    users = ReviewSite(spark, root).users
    return users.select("user_id", C.split_all("friends").alias("tokens"))


FRIEND_TOKEN_LISTS_SQL = "SELECT user_id, string_split(friends, ',') AS tokens FROM user_raw"


def menu_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each menu's timestamp as its calendar date in UTC."""
    return Archive(spark, root).raw_menu.select("id", C.utc_date("date").alias("date1"))


MENU_DATES_SQL = "SELECT id, CAST(timezone('UTC', date) AS DATE) AS date1 FROM menu"


def dish_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Highest minus lowest price of each dish row, missing prices as 0."""
    dish = Archive(spark, root).raw_dish
    return dish.select("id", "lowest_price", "highest_price",
                       C.price_range("highest_price", "lowest_price").alias("range"))


DISH_PRICE_RANGES_SQL = (
    "SELECT id, lowest_price, highest_price, "
    "coalesce(highest_price, 0.0) - coalesce(lowest_price, 0.0) AS range FROM dish"
)


def menu_page_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Dishes per page of each menu (0.0 for a missing count, NULL for no pages)."""
    menu = Archive(spark, root).raw_menu
    return menu.select("id", "dish_count", "page_count",
                       C.dishes_per_page("dish_count", "page_count").alias("dishes_per_page"))


MENU_PAGE_RATIOS_SQL = CURATED_VIEWS_SQL + (
    "SELECT id, dish_count, page_count, dishes_per_page FROM menu_enriched"
)


def dish_prices_defaulted(spark: SparkSession, root: str) -> DataFrame:
    """Dish prices with a missing price replaced by 0."""
    dish = Archive(spark, root).raw_dish
    return dish.select(
        "id",
        F.coalesce("lowest_price", F.lit(0.0)).alias("lowest_price"),
        F.coalesce("highest_price", F.lit(0.0)).alias("highest_price"),
    )


DISH_PRICES_DEFAULTED_SQL = (
    "SELECT id, coalesce(lowest_price, 0.0) AS lowest_price, "
    "coalesce(highest_price, 0.0) AS highest_price FROM dish"
)


def elite_tokens_nulled(spark: SparkSession, root: str) -> DataFrame:
    """Elite-year tokens with the text 'None' read as NULL."""
    users = ReviewSite(spark, root).users.where(F.col("elite").isNotNull())
    tokens = users.select("user_id", F.explode(C.split_all("elite")).alias("token"))
    return tokens.select("user_id", "token", F.nullif("token", F.lit("None")).alias("year_text"))


ELITE_TOKENS_NULLED_SQL = CURATED_VIEWS_SQL + (
    "SELECT user_id, token, nullif(token, 'None') AS year_text FROM elite_tokens"
)


def page_orientations(spark: SparkSession, root: str) -> DataFrame:
    """Each raw page's orientation from its pixel size."""
    pages = Archive(spark, root).raw_pages
    return pages.select("id", "full_height", "full_width",
                        C.page_orientation("full_height", "full_width").alias("orientation"))


PAGE_ORIENTATIONS_SQL = """
SELECT id, full_height, full_width,
       CASE WHEN full_height > full_width THEN 'vertical'
            WHEN full_height < full_width THEN 'horizontal' ELSE 'N/A' END AS orientation
FROM menu_page
"""

# ---------------------------------------------------------------------------
# Row transforms as lazy tables.


def dishes_with_range(spark: SparkSession, root: str) -> DataFrame:
    """The curated dish rows: every column plus the price range."""
    return Archive(spark, root).dish


DISHES_WITH_RANGE_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_dish"


def menus_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Menus with their calendar date and dishes per page."""
    return Archive(spark, root).menu_enriched


MENUS_ENRICHED_SQL = CURATED_VIEWS_SQL + "SELECT * FROM menu_enriched"


def pages_with_orientation(spark: SparkSession, root: str) -> DataFrame:
    """Pages of existing menus with their orientation."""
    return Archive(spark, root).pages


PAGES_WITH_ORIENTATION_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_page"


def businesses_with_clean_name(spark: SparkSession, root: str) -> DataFrame:
    """Businesses with their name stripped of outer double quotes."""
    return ReviewSite(spark, root).business


BUSINESSES_WITH_CLEAN_NAME_SQL = CURATED_VIEWS_SQL + "SELECT * FROM cur_business"


def friend_edges(spark: SparkSession, root: str) -> DataFrame:
    """One directed edge per friend-list token, tokens kept as written."""
    return ReviewSite(spark, root).friend


FRIEND_EDGES_SQL = CURATED_VIEWS_SQL + "SELECT * FROM friend"


def elite_years(spark: SparkSession, root: str) -> DataFrame:
    """One row per elite-list token, read as an integer year."""
    return ReviewSite(spark, root).elite


ELITE_YEARS_SQL = CURATED_VIEWS_SQL + "SELECT * FROM elite"
