"""Normalization: unnesting packed lists and splitting wide tables.

The user table packs two lists into strings: ``friends`` (user ids joined by
commas) and ``elite`` (years joined by commas).  Unnesting makes them rows.
The menu table mixes a menu's own columns with its location and currency,
which are split into their own tables keyed by ``menu_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import columns as C


def friend_edges(users: DataFrame) -> DataFrame:
    """One directed edge ``(user_id, friend_id)`` per token of ``friends``.

    Tokens are kept exactly as written: not trimmed, empty tokens and the text
    'None' included, repeats kept.  A NULL list gives no rows.
    """
    return users.where(F.col("friends").isNotNull()).select(
        "user_id", F.explode(C.split_all("friends")).alias("friend_id")
    )


def elite_years(users: DataFrame) -> DataFrame:
    """One row per token of ``elite``, read as an integer year.

    A token that is empty, 'None' or not an integer gives a NULL year; outer
    spaces are ignored.  A NULL list gives no rows.
    """
    tokens = users.where(F.col("elite").isNotNull()).select(
        "user_id", F.explode(C.split_all("elite")).alias("token")
    )
    return tokens.select("user_id", C.parse_int_token("token").alias("elite"))


def clean_friend_edges(users: DataFrame, drop_self: bool = False) -> DataFrame:
    """Distinct directed edges with trimmed tokens, ignoring '' and 'None'.

    Tokens are deduplicated within each user's list; user ids are unique in
    the user table, so the edges are distinct without a shuffle.
    """
    edges = users.where(F.col("friends").isNotNull()).select(
        "user_id", F.explode(F.array_distinct(C.trimmed_tokens("friends"))).alias("friend_id")
    )
    if drop_self:
        edges = edges.where(F.col("user_id") != F.col("friend_id"))
    return edges


def split_menu_core(menu_enriched: DataFrame) -> DataFrame:
    """The menu's own columns; ``date1`` becomes ``date``."""
    cols = [F.col("date1").alias("date") if f.name == "date" else F.col(f.name)
            for f in schemas.CURATED_MENU.fields]
    return menu_enriched.select(*cols)


def split_menu_location(menu_enriched: DataFrame) -> DataFrame:
    return menu_enriched.select(F.col("id").alias("menu_id"), "location", "location_type")


def split_menu_currency(menu_enriched: DataFrame) -> DataFrame:
    return menu_enriched.select(F.col("id").alias("menu_id"), "currency", "currency_symbol")


def user_profile(users: DataFrame) -> DataFrame:
    """Every user column except the friend list, in the declared order."""
    return users.select(*[f.name for f in schemas.USER_PROFILE.fields])
