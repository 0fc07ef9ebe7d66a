"""A small archive and review site, made up for the tests.

It holds what real tables hold: copies of rows, missing keys, orphans, ties and
names that differ in case, so that every expected row can be worked out by hand.
"""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

DISH = [
    {"id": 1, "name": "Coffee", "menus_appeared": 3000, "times_appeared": 5, "lowest_price": 0.1, "highest_price": 0.5},
    {"id": 1, "name": "Coffee", "menus_appeared": 3000, "times_appeared": 5, "lowest_price": 0.1, "highest_price": 0.5},
    {"id": 2, "name": "coffee ", "menus_appeared": 1500, "highest_price": 2.0},
    {"id": 3, "menus_appeared": 10, "times_appeared": 1},
    {"id": 4, "name": "Tea", "menus_appeared": 2600, "times_appeared": 8, "lowest_price": 0.2, "highest_price": 0.2},
]
_BETA = {"id": 2, "place": "beta", "currency": "Dollars", "location": " Beta", "page_count": 0, "dish_count": 5,
         "date": dt.datetime(1909, 12, 31, tzinfo=UTC)}
MENU = [
    {"id": 1, "place": "Alpha Inn", "event": "BANQUET", "venue": "HOTEL", "location": "beta", "currency": "Dollars",
     "currency_symbol": "$", "page_count": 12, "dish_count": 24, "date": dt.datetime(1901, 5, 1, 23, 30, tzinfo=UTC)},
    _BETA, _BETA,
    {"id": 3, "event": "banquet", "venue": "HOTEL", "dish_count": 7},
]
PAGE = [
    {"id": 10, "menu_id": 1, "page_number": 2, "full_height": 100, "full_width": 50},
    {"id": 11, "menu_id": 1, "page_number": 1, "full_height": 200, "full_width": 300},
    {"id": 12, "menu_id": 2, "page_number": 1, "full_height": 200, "full_width": 200},
    {"id": 13, "menu_id": 99, "full_height": 500, "full_width": 10},
    {"id": 14, "full_width": 5},
    {"id": 15, "menu_id": 3, "full_height": 150, "full_width": 300},
]
_CUP = {"id": 100, "menu_page_id": 10, "price": 0.5, "dish_id": 1, "ypos": 0.5, "xpos": 0.1}
ITEM = [
    _CUP, _CUP,
    {"id": 101, "menu_page_id": 10, "price": 1500.0, "dish_id": 2, "ypos": 0.2, "xpos": 0.9},
    {"id": 102, "menu_page_id": 11, "price": 2.0, "high_price": 3.0, "dish_id": 4},
    {"id": 103, "menu_page_id": 12, "dish_id": 1},
    {"id": 104, "menu_page_id": 13, "price": 9.0, "dish_id": 1},
    {"id": 105, "menu_page_id": 10, "price": 4.0, "dish_id": 77},
    {"id": 106, "price": 1.0},
    {"id": 4, "menu_page_id": 12, "price": 3.0, "dish_id": 4},
]
BUSINESS = [
    {"business_id": "b1", "name": '"Alpha Inn"', "stars": 4.0, "is_open": 1, "city": "Reed"},
    {"business_id": "b2", "name": "BETA", "stars": 3.0, "is_open": 1, "city": "REED "},
    {"business_id": "b3", "stars": 5.0, "is_open": 0},
]
USER = [
    {"user_id": "u1", "friends": "u2, u3,u2,None", "elite": "2012,None, 2013", "review_count": 7},
    {"user_id": "u2", "friends": "u1", "elite": "", "review_count": 2},
    {"user_id": "u3"},
]
_DAY = dt.date(2015, 1, 1)
_TWIN = {"review_id": "r2", "user_id": "u2", "business_id": "b1", "stars": 5, "date": _DAY}
REVIEW = [
    {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5, "date": _DAY},
    _TWIN, _TWIN,
    {"review_id": "r3", "user_id": "u3", "business_id": "b2", "date": _DAY},
    {"review_id": "r4", "user_id": "u2", "business_id": "b2", "stars": 4, "date": dt.date(2015, 1, 3)},
    {"review_id": "r5", "user_id": "u3", "business_id": "b3", "stars": 5, "date": _DAY},
]
ROWS = {"dish": DISH, "menu": MENU, "menu_page": PAGE, "menu_item": ITEM, "business": BUSINESS, "user_raw": USER,
        "review": REVIEW}

_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "date": pa.date32(),
          "timestamp": pa.timestamp("us", tz="UTC")}


def write(folder, schemas):
    """Write all tables under ``folder`` with the declared ``schemas``."""
    for name, rows in ROWS.items():
        fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in schemas[name].fields]
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema(fields)), folder / f"{name}.parquet")
