"""Declared schemas of the raw input tables and of the curated tables.

The raw tables are the two source datasets as delivered: a historical
restaurant-menu archive (dish, menu, menu_page, menu_item) and a business
review site (business, user_raw, review).  The curated tables are what the
curation jobs write.  Every column is nullable; keys are not declared in the
files, so the jobs check them.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def schema_from(spec: str) -> T.StructType:
    """Build a StructType of nullable fields from a ``name type, ...`` list."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def _extend(base: T.StructType, spec: str, drop: tuple[str, ...] = ()) -> T.StructType:
    """Columns of ``base`` (less ``drop``) followed by the columns in ``spec``."""
    kept = [f for f in base.fields if f.name not in drop]
    return T.StructType(kept + list(schema_from(spec).fields))


DISH = schema_from(
    "id bigint, name string, description string, menus_appeared bigint, "
    "times_appeared bigint, first_appeared bigint, last_appeared bigint, "
    "lowest_price double, highest_price double"
)

MENU = schema_from(
    "id bigint, name string, venue string, place string, event string, "
    "physical_description string, occasion string, call_number string, "
    "keywords string, language string, location string, location_type string, "
    "notes string, currency string, currency_symbol string, sponsor string, "
    "status string, page_count bigint, dish_count bigint, date timestamp"
)

MENU_PAGE = schema_from(
    "id bigint, menu_id bigint, page_number bigint, image_id string, "
    "full_height bigint, full_width bigint, uuid string"
)

MENU_ITEM = schema_from(
    "id bigint, menu_page_id bigint, price double, high_price double, "
    "dish_id bigint, created_at timestamp, updated_at timestamp, "
    "xpos double, ypos double"
)

BUSINESS = schema_from(
    "business_id string, name string, neighborhood string, address string, "
    "city string, state string, postal_code string, latitude double, "
    "longitude double, stars double, review_count bigint, is_open bigint, "
    "categories string"
)

_COMPLIMENTS = (
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
)

USER_RAW = schema_from(
    "user_id string, name string, review_count bigint, yelping_since date, "
    "friends string, useful bigint, funny bigint, cool bigint, fans bigint, "
    "elite string, average_stars double, "
    + ", ".join(f"{c} bigint" for c in _COMPLIMENTS)
)

REVIEW = schema_from(
    "review_id string, user_id string, business_id string, stars bigint, "
    "useful bigint, funny bigint, cool bigint, text string, date date"
)

# Further records about menus and reviews, kept apart from the curated datasets.
PLACE_READING = schema_from("id bigint, menu_id bigint, place string")
REVIEW_ARRIVAL = schema_from("review_id string, business_id string, date date, arrived timestamp")

RAW = {
    "dish": DISH,
    "menu": MENU,
    "menu_page": MENU_PAGE,
    "menu_item": MENU_ITEM,
    "business": BUSINESS,
    "user_raw": USER_RAW,
    "review": REVIEW,
}

# Curated tables.
CURATED_DISH = _extend(DISH, "range double")

MENU_ENRICHED = _extend(MENU, "date1 date, dishes_per_page double", drop=("date",))

CURATED_MENU = schema_from(
    "id bigint, name string, venue string, place string, event string, "
    "physical_description string, occasion string, call_number string, "
    "keywords string, language string, notes string, sponsor string, "
    "status string, page_count bigint, dish_count bigint, date date, "
    "dishes_per_page double"
)

LOCATION = schema_from("menu_id bigint, location string, location_type string")
CURRENCY = schema_from("menu_id bigint, currency string, currency_symbol string")

CURATED_MENU_PAGE = _extend(MENU_PAGE, "orientation string")

CURATED_BUSINESS = _extend(BUSINESS, "newname string")

FRIEND = schema_from("user_id string, friend_id string")
ELITE = schema_from("user_id string, elite bigint")

USER_PROFILE = T.StructType([f for f in USER_RAW.fields if f.name != "friends"])
