"""Streaming jobs over review files that arrive in several batches, with a restart."""

import datetime as dt
import os

import pyarrow.parquet as pq

from conftest import data_dir, duckdb_rows, normalised, rows_match
from larder import schemas
from larder.streaming import reviews as streams


def _arrive(tmp_path, parts):
    """Write review row groups as separate files in arrival order."""
    folder = tmp_path / "incoming"
    folder.mkdir(exist_ok=True)
    start = len(os.listdir(folder))
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"part-{start + i:03d}.parquet")
    return str(folder)


def _review_parts(n_parts):
    """The review table in slices, newest first (so older rows arrive late),
    then the oldest slice again (so copies arrive in another batch)."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "review.parquet"))
    size = -(-table.num_rows // n_parts)
    slices = [table.slice(i * size, size) for i in range(n_parts)]
    return slices[::-1] + [slices[0]]


def test_ingest_and_aggregates_survive_restart(spark, tmp_path):
    parts = _review_parts(4)
    folder = _arrive(tmp_path, parts[:3])
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    daily = str(tmp_path / "daily")
    src = lambda: streams.review_stream(spark, folder, max_files_per_trigger=1)
    streams.ingest_reviews(src(), table, quarantine, str(tmp_path / "cp1"))
    streams.daily_business_reviews(src(), daily, str(tmp_path / "cp2"))
    _arrive(tmp_path, parts[3:])
    streams.ingest_reviews(src(), table, quarantine, str(tmp_path / "cp1"))
    streams.daily_business_reviews(src(), daily, str(tmp_path / "cp2"))

    root = data_dir("sf0.001")
    got = streams.read_batches(spark, table, schemas.REVIEW).drop("batch_id")
    want = duckdb_rows(streams.REVIEW_STREAM_INGEST_SQL, root)
    assert rows_match(normalised(tuple(r) for r in got.collect()), normalised(want))
    schema = schemas.schema_from("business_id string, date date, reviews bigint, avg_stars double")
    current = streams.latest_per_key(streams.read_batches(spark, daily, schema),
                                     ["business_id", "date"], ["reviews", "avg_stars"])
    assert rows_match(normalised(tuple(r) for r in current.collect()),
                      normalised(duckdb_rows(streams.BUSINESS_DAILY_REVIEWS_STREAM_SQL, root)))


def test_folded_batches_are_read_once(spark, tmp_path):
    table = str(tmp_path / "ratings")
    day = dt.date(2018, 1, 1)

    def batch(number, rows):
        spark.createDataFrame([(*row, day) for row in rows], streams.RATINGS).write.mode("overwrite").parquet(
            f"{table}/batch_id={number}")

    def current():
        return {tuple(r)[:3] for r in streams.current_rows(spark, table, streams.RATINGS, ["business_id"]).collect()}

    def fold():
        return streams.fold_batches(spark, table, streams.RATINGS, ["business_id"], every=2)

    assert current() == set() and fold() is None
    batch(0, [("a", 1, 5.0), ("b", 1, 2.0)])
    batch(1, [("a", 2, 4.0), (None, 1, 1.0)])
    assert fold() is None  # the newest batch may be written again, so only one could be folded
    batch(2, [("b", 2, 3.0)])
    batch(3, [])
    assert current() == {("a", 2, 4.0), ("b", 2, 3.0), (None, 1, 1.0)}
    assert fold() == 2 and fold() is None
    # Folded batches are no longer read; the newest one counts as it is now.
    batch(0, [("x", 9, 9.0)])
    batch(3, [("a", 3, 3.0), (None, 2, 2.0)])
    assert current() == {("a", 3, 3.0), ("b", 2, 3.0), (None, 2, 2.0)}
    # A fold that was stopped half-way has no marker and does not count.
    spark.createDataFrame([("y", 1, 1.0, day)], streams.RATINGS).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/folded/3-stopped")
    batch(4, [("c", 1, 1.0)])
    batch(5, [("c", 2, 1.5)])
    assert fold() == 4
    assert current() == {("a", 3, 3.0), ("b", 2, 3.0), (None, 2, 2.0), ("c", 2, 1.5)}


def test_weekly_windows_drop_reviews_beyond_lateness(spark, tmp_path):
    import pyarrow as pa

    def rows(ids, day):
        # Made-up reviews of one business, for the watermark check.
        n = len(ids)
        return pa.table({
            "review_id": ids, "user_id": ["u"] * n, "business_id": ["b"] * n,
            "stars": pa.array([4] * n, pa.int64()), "useful": pa.array([0] * n, pa.int64()),
            "funny": pa.array([0] * n, pa.int64()), "cool": pa.array([0] * n, pa.int64()),
            "text": ["t"] * n, "date": [day] * n,
        })

    first = dt.date(2018, 1, 1)
    folder = _arrive(tmp_path, [rows(["a", "b"], first), rows(["c"], first + dt.timedelta(days=60))])
    table = str(tmp_path / "weeks")
    src = lambda: streams.review_stream(spark, folder, max_files_per_trigger=1)
    streams.weekly_reviews(src(), table, str(tmp_path / "cp"), lateness="7 days")
    _arrive(tmp_path, [rows(["late"], first + dt.timedelta(days=1))])
    streams.weekly_reviews(src(), table, str(tmp_path / "cp"), lateness="7 days")
    schema = schemas.schema_from("business_id string, week_start date, week_end date, reviews bigint")
    weeks = {(r.week_start, r.reviews) for r in streams.read_batches(spark, table, schema).collect()}
    assert weeks == {(dt.date(2018, 1, 1), 2)}


def _bad_review_file(folder):
    """A made-up review file whose stars column holds text."""
    import pyarrow as pa

    table = pa.table({
        "review_id": ["r1"], "user_id": ["u"], "business_id": ["b"], "stars": ["five"],
        "useful": pa.array([0], pa.int64()), "funny": pa.array([0], pa.int64()),
        "cool": pa.array([0], pa.int64()), "text": ["t"], "date": [__import__("datetime").date(2018, 1, 1)],
    })
    pq.write_table(table, os.path.join(folder, "review.parquet"))


def test_files_off_schema_fail_the_load(spark, tmp_path):
    import pytest

    from larder.jobs import curation
    from larder.sources.tables import SchemaMismatch

    folder = tmp_path / "tables"
    folder.mkdir()
    _bad_review_file(str(folder))
    with pytest.raises(SchemaMismatch):
        curation.review_load(spark, str(folder), target=str(tmp_path / "out"), quarantine=str(tmp_path / "q"))
    assert not os.path.exists(tmp_path / "out")
    with pytest.raises(Exception):
        streams.ingest_reviews(streams.review_stream(spark, str(folder)), str(tmp_path / "t"),
                               str(tmp_path / "q2"), str(tmp_path / "cp"))
    # A failed batch commits no data files.
    assert not list((tmp_path / "t").rglob("*.parquet"))
