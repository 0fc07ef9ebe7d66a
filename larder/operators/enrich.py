"""Row-wise enrichments: each keeps every row and adds or retypes a column.

None needs a shuffle or a Python worker; each is a projection over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import columns as C


def with_price_range(dish: DataFrame) -> DataFrame:
    """Add ``range`` = highest minus lowest price, a NULL price read as 0."""
    return dish.withColumn("range", C.price_range("highest_price", "lowest_price"))


def retype_menu_date(menu: DataFrame) -> DataFrame:
    """Replace timestamp ``date`` with ``date1``, its calendar date in UTC."""
    return menu.withColumn("date1", C.utc_date("date")).drop("date")


def with_dishes_per_page(menu: DataFrame) -> DataFrame:
    """Add ``dishes_per_page`` (see :func:`larder.functions.columns.dishes_per_page`)."""
    return menu.withColumn("dishes_per_page", C.dishes_per_page("dish_count", "page_count"))


def enrich_menu(menu: DataFrame) -> DataFrame:
    """Date retyping followed by dishes per page: the enriched menu table."""
    return with_dishes_per_page(retype_menu_date(menu))


def with_orientation(pages: DataFrame) -> DataFrame:
    """Add ``orientation``: vertical, horizontal or N/A from the pixel size."""
    return pages.withColumn("orientation", C.page_orientation("full_height", "full_width"))


def with_clean_name(business: DataFrame) -> DataFrame:
    """Add ``newname``: ``name`` without any leading or trailing double quotes."""
    return business.withColumn("newname", C.strip_outer("name", '"'))


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key value.  Rows sharing a key are copies, so any serves.

    Select only the needed columns before calling this: the shuffle carries
    every column of ``df``.
    """
    return df.dropDuplicates(list(keys))
