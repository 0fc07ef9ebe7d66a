"""Golden cases for the row transforms, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from larder import schemas
from larder.operators import enrich, normalize


def _dish(spark, rows):
    full = [(i, "d", None, 1, 1, 1900, 1901, low, high) for i, (low, high) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.DISH)


def test_price_range_reads_missing_prices_as_zero(spark):
    df = enrich.with_price_range(_dish(spark, [(2.0, 5.0), (None, 5.0), (2.0, None), (None, None)]))
    assert [r.range for r in df.orderBy("id").collect()] == [3.0, 5.0, -2.0, 0.0]


def test_orientation_branches(spark):
    rows = [(1, 1, 1, "i", h, w, "u") for h, w in [(10, 5), (5, 10), (7, 7), (None, 3), (3, None)]]
    pages = spark.createDataFrame(rows, schemas.MENU_PAGE).withColumn("id", F.monotonically_increasing_id())
    got = [r.orientation for r in enrich.with_orientation(pages).orderBy("id").collect()]
    assert got == ["vertical", "horizontal", "N/A", "N/A", "N/A"]


def test_clean_name_strips_only_outer_quotes(spark):
    names = ['"A"', '"""A""', '" A "', 'A "B"', 'A"s', '""', None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.newname for r in enrich.with_clean_name(df).collect()]
    assert got == ["A", "A", " A ", 'A "B', 'A"s', "", None]


def _menu(spark, rows):
    base = (None,) * 16
    full = [(i,) + base + (p, d, ts) for i, (p, d, ts) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.MENU)


def test_menu_enrichment(spark):
    late = dt.datetime(1923, 6, 13, 23, 30)
    df = enrich.enrich_menu(_menu(spark, [(2, 7, late), (None, 4, None), (3, None, None), (0, 5, None), (0, None, None)]))
    rows = df.orderBy("id").collect()
    assert [r.dishes_per_page for r in rows] == [3.5, 0.0, 0.0, None, 0.0]
    assert rows[0].date1 == dt.date(1923, 6, 13)
    assert rows[1].date1 is None
    assert df.columns == [f.name for f in schemas.MENU_ENRICHED.fields]


def _users(spark, friends=None, elite=None):
    rows = []
    for i, (f, e) in enumerate(zip(friends, elite)):
        rows.append((f"u{i}", "n", 1, dt.date(2010, 1, 1), f, 0, 0, 0, 0, e, 3.0) + (0,) * 11)
    return spark.createDataFrame(rows, schemas.USER_RAW)


def test_friend_tokens_kept_exactly(spark):
    users = _users(spark, ["a, b,a", "None", "", None, "x,"], [None] * 5)
    got = sorted((r.user_id, r.friend_id) for r in normalize.friend_edges(users).collect())
    assert got == sorted([("u0", "a"), ("u0", " b"), ("u0", "a"), ("u1", "None"), ("u2", ""),
                          ("u4", "x"), ("u4", "")])


def test_elite_years_parse_tokens(spark):
    users = _users(spark, [None] * 5, ["2015,2016", "None", " 2016", "", "201,x,2017.5"])
    got = sorted(((r.user_id, r.elite) for r in normalize.elite_years(users).collect()),
                 key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert got == [("u0", 2015), ("u0", 2016), ("u1", None), ("u2", 2016), ("u3", None),
                   ("u4", 201), ("u4", None), ("u4", None)]


def test_menu_split_rejoins(spark):
    enriched = enrich.enrich_menu(_menu(spark, [(1, 2, None), (3, 4, None)]))
    core = normalize.split_menu_core(enriched)
    loc = normalize.split_menu_location(enriched)
    cur = normalize.split_menu_currency(enriched)
    back = core.join(loc, core.id == loc.menu_id).join(cur, core.id == cur.menu_id)
    assert back.count() == enriched.count()
    assert core.columns == [f.name for f in schemas.CURATED_MENU.fields]
