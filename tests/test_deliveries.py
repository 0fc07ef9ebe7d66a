"""Streams of reviews and delivery notices, in many batches with restarts, equal one pass over all rows."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir, duckdb_rows, normalised
from larder.streaming import deliveries
from larder.streaming.reviews import latest_per_key, read_batches, review_stream


def _deal(folder, table, parts):
    """Adds the table's rows to ``folder`` as ``parts`` files in order."""
    os.makedirs(folder, exist_ok=True)
    start, size = len(os.listdir(folder)), -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{start + i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (start + i + 1, start + i + 1))  # files are read in order of their age


def brute_force_alerts(rows, days=7):
    """Straight from the definition, business by business and moment by moment."""
    span, out = dt.timedelta(days=days), set()
    of = {}
    for _, business, arrived in set(rows):
        of.setdefault(business, []).append(arrived)
    for business, times in of.items():
        last = None
        for t in sorted(set(times)):
            recent = sum(t - span < x <= t for x in times)
            before = sum(t - 2 * span < x <= t - span for x in times)
            if recent >= 3 and recent >= 3 * before and (last is None or t - last >= span):
                out.add((business, t, recent, before))
                last = t
    return out


def _alerts(spark, table):
    rows = latest_per_key(read_batches(spark, table, deliveries.ALERTS), ["business_id", "alerted"], ["recent", "before"]).collect()
    return {(r.business_id, r.alerted, r.recent, r.before) for r in rows}


@pytest.mark.parametrize("parts", [1, 6])
def test_alerts_of_made_up_bursts(spark, tmp_path, parts):
    rng = random.Random(parts)
    first, moment, rows = dt.datetime(2015, 1, 1), 0, []
    for i in range(240):
        # Made-up deliveries: many at one moment, others hours or weeks apart, and some repeated.
        moment += rng.choice([0, 0, 0, 1, 20, 100, 400])
        rows.append((f"r{i}", rng.choice("aab"), first + dt.timedelta(hours=moment)))
    notices = [row for i, row in enumerate(rows) for row in ([row, rows[i - 2]] if i % 9 == 8 else [row])]
    table = pa.table({"review_id": [r[0] for r in notices], "business_id": [r[1] for r in notices], "date": [r[2].date() for r in notices],
                      "arrived": pa.array([r[2] for r in notices], pa.timestamp("us", tz="UTC"))})
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for half in (table.slice(0, 130), table.slice(130)):
        _deal(source, half, parts)
        deliveries.watch_bursts(deliveries.arrival_stream(spark, source, 1), out, str(tmp_path / "cp"))
    want = brute_force_alerts(rows)
    assert len(want) > 5 and _alerts(spark, out) == want


def _notices(rows):
    return pa.table({"review_id": [r[0] for r in rows], "business_id": pa.array([r[1] for r in rows], pa.string()), "date": [dt.date(2015, 1, 1)] * len(rows),
                     "arrived": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC"))})


def test_businesses_are_watched_in_groups(spark, tmp_path):
    # Made-up deliveries of many businesses, one of them without an id, and one without a moment.
    first, rng = dt.datetime(2015, 1, 1), random.Random(5)
    moments = sorted(first + dt.timedelta(minutes=rng.randrange(60 * 24 * 60)) for _ in range(600))
    rows = [(f"r{i}", rng.choice([None, *(f"b{k}" for k in range(40))]), t) for i, t in enumerate(moments)]
    source, out, checkpoint = (str(tmp_path / part) for part in ("in", "out", "cp"))
    for part in (rows[:300], [*rows[300:], ("r", "b0", None)]):
        _deal(source, _notices(part), 2)
        deliveries.watch_bursts(deliveries.arrival_stream(spark, source, 1), out, checkpoint, groups=3)
    want = brute_force_alerts(rows)
    assert len(want) > 20 and {business for business, *_ in want} > {None} and _alerts(spark, out) == want
    assert spark.read.format("statestore").load(checkpoint).count() == 3


def test_quiet_businesses_are_forgotten(spark, tmp_path):
    # Made-up deliveries: one business goes quiet while another of its group goes on.
    source, out, checkpoint = (str(tmp_path / part) for part in ("in", "out", "cp"))
    for i, business in enumerate(["quiet", "busy", "busy", "busy"]):
        _deal(source, _notices([(f"r{i}", business, dt.datetime(2015, 1, 1) + dt.timedelta(days=10 * i))]), 1)
        deliveries.watch_bursts(deliveries.arrival_stream(spark, source), out, checkpoint, groups=1)
    kept = spark.read.format("statestore").load(checkpoint).selectExpr("inline(value.groupState.businesses)").collect()
    assert [(r.business_id, len(r.times)) for r in kept] == [("busy", 2)]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_alerts_over_a_table(spark, scale):
    rows = [(r.review_id, r.business_id, r.arrived) for r in spark.read.parquet(f"{data_dir(scale)}/review_arrival.parquet").collect()]
    assert {tuple(r) for r in deliveries.review_burst_alerts(spark, data_dir(scale)).collect()} == brute_force_alerts(rows)


def _wanted(root):
    sql = deliveries.REVIEW_DELIVERY_JOIN_SQL.replace("review_arrival a", f"read_parquet('{root}/review_arrival.parquet') a")
    return normalised(duckdb_rows(sql, root))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deliveries_over_tables(spark, scale):
    assert normalised(deliveries.review_delivery_join(spark, data_dir(scale)).collect()) == _wanted(data_dir(scale))


def test_either_stream_may_come_first(spark, tmp_path):
    root = data_dir("sf0.001")
    tables = {name: pq.read_table(f"{root}/{name}.parquet") for name in ("review", "review_arrival")}
    half = tables["review"].num_rows // 2
    turns = [("review", (0, half)), ("review_arrival", (0,)), ("review", (half,))]
    for name in tables:
        _deal(tmp_path / name, tables[name].slice(0, 0), 1)
    for name, rows in turns:
        _deal(tmp_path / name, tables[name].slice(*rows), 2)
        deliveries.join_deliveries(review_stream(spark, str(tmp_path / "review"), 1), deliveries.arrival_stream(spark, str(tmp_path / "review_arrival"), 1),
                                   str(tmp_path / "out"), str(tmp_path / "cp"))
    got = read_batches(spark, str(tmp_path / "out"), deliveries.DELIVERED).drop("batch_id").collect()
    assert normalised(got) == _wanted(root)


def test_state_that_cannot_match_is_dropped(spark, tmp_path):
    # Made-up notices without reviews: once both streams are past them, nothing is kept.
    days = [dt.date(2010, 1, 1), dt.date(2016, 1, 1), dt.date(2016, 1, 2), dt.date(2016, 1, 3)]
    for i, day in enumerate(days):
        review = pa.table({"review_id": [f"r{i}"], "user_id": ["u"], "business_id": ["b"], "stars": [4], "useful": [0], "funny": [0],
                           "cool": [0], "text": ["t"], "date": [day]})
        notice = pa.table({"review_id": [f"n{i}"], "business_id": ["b"], "date": [day],
                           "arrived": pa.array([dt.datetime.combine(day, dt.time(1))], pa.timestamp("us", tz="UTC"))})
        _deal(tmp_path / "r", review, 1)
        _deal(tmp_path / "n", notice, 1)
        deliveries.join_deliveries(review_stream(spark, str(tmp_path / "r")), deliveries.arrival_stream(spark, str(tmp_path / "n")),
                                   str(tmp_path / "out"), str(tmp_path / "cp"), lateness="10 days")
    late = pa.table({"review_id": ["r0"], "business_id": ["b"], "date": [days[0]],
                     "arrived": pa.array([dt.datetime(2010, 1, 2)], pa.timestamp("us", tz="UTC"))})
    _deal(tmp_path / "n", late, 1)
    deliveries.join_deliveries(review_stream(spark, str(tmp_path / "r")), deliveries.arrival_stream(spark, str(tmp_path / "n")),
                               str(tmp_path / "out"), str(tmp_path / "cp"), lateness="10 days")
    assert read_batches(spark, str(tmp_path / "out"), deliveries.DELIVERED).isEmpty()
