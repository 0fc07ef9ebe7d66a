"""Queries on a small archive whose results are worked out by hand (see small_site)."""

import datetime as dt
import json

import pytest

import small_site
from larder import schemas
from larder.plans import approx, readings

ANY = object()  # every column


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("small_site")
    small_site.write(folder, schemas.RAW)
    return str(folder)


A, B = "Alpha Inn", "BETA"


def test_transcribers_outvote_a_misread_place(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    small_site.write(tmp_path, schemas.RAW)
    # Made-up readings: two hands agree against the menu's own, one agrees with it, one has no letters.
    rows = [(1, 1, "ALPHA-INK"), (2, 1, "alpha ink"), (2, 1, "alpha ink"), (3, 2, "Béta"), (4, 3, "???"), (5, 3, None)]
    pq.write_table(pa.table({"id": [r[0] for r in rows], "menu_id": [r[1] for r in rows],
                             "place": [r[2] for r in rows]}), tmp_path / "place_reading.parquet")
    got = [tuple(r) for r in readings.place_consensus(spark, str(tmp_path)).orderBy("menu_id").collect()]
    assert got == [(1, "alpha ink", 2, 3, True), (2, "beta", 2, 2, False)]


def test_share_of_reviews_in_time(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    day, moment = dt.date(2015, 1, 30), lambda d, h: dt.datetime(2015, 2, d, h, tzinfo=small_site.UTC)
    rows = [("a", moment(1, 0)), ("a", moment(1, 0)), ("b", moment(6, 23)), ("c", moment(7, 0)), ("d", moment(28, 5))]
    pq.write_table(pa.table({"review_id": [r[0] for r in rows], "business_id": ["b"] * 5, "date": [day] * 5,
                             "arrived": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC"))}),
                   tmp_path / "review_arrival.parquet")
    assert [tuple(r) for r in readings.review_lateness(spark, str(tmp_path)).collect()] == [
        (dt.date(2015, 1, 1), 4, 0.5, 0.75, 1.0)]
