"""Refreshes that write only what changed, merged dishes, and lines of JSON."""

import os

import pytest

import small_site
from conftest import normalised
from larder import schemas
from larder.jobs import refresh, site_import
from larder.sources import sinks

SCHEMA = schemas.schema_from("k string, v bigint")


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_refresh_equals_a_rebuild(spark, tmp_path):
    target = str(tmp_path / "t")
    base = [(f"k{i}", i) for i in range(40)] + [("k1", None), (None, 1), (None, None)]
    # Each state follows the one before: nothing, repeats, changes of one key, NULL for a value, removals, and all gone.
    states = [(base, (41, 0, 0)), (base[::-1], (0, 0, 0)), (base + [("k3", 3)], (0, 1, 0)), (base[1:] + [("new", 1)], (1, 1, 1)),
              (base[1:-1] + [("new", None)], (0, 2, 0)), (base[:5], (1, 1, 37)), ([], (0, 0, 5)), ([], (0, 0, 0)), (base, (41, 0, 0))]
    before = {}
    for rows, changes in states:
        assert refresh.refresh_table(spark.createDataFrame(rows, SCHEMA), "k", target, SCHEMA, 8) == changes
        got = spark.read.parquet(target).select("k", "v").collect()
        assert normalised(got) == normalised(rows)
        after = _files(target)
        if sum(changes) == 0:
            assert after == before
        elif sum(changes) < 4:
            assert len(after.items() & before.items()) >= 4
        before = after
    with pytest.raises(ValueError):
        refresh.refresh_table(spark.createDataFrame(base, SCHEMA), "k", target, SCHEMA, 16)
    with pytest.raises(sinks.UnsafeOverwrite):
        refresh.refresh_table(spark.read.parquet(target).select("k", "v"), "k", target, SCHEMA, 8)


def test_lines_that_do_not_fit(spark):
    schema = schemas.schema_from("a string, n bigint, x double, d date")
    good = {'{"a": " b\\n\\"é", "n": 9007199254740993, "x": 0.1, "d": "2020-02-29"}': (' b\n"é', 9007199254740993, 0.1, "2020-02-29"),
            '{"n": null, "a": ""}': ("", None, None, None), "{}": (None,) * 4, ' {"x": 1, "other": [1]}': (None, None, 1.0, None)}
    # Made-up lines with values of other types, and lines that are no object.
    bad = ['{"n": "many"}', '{"n": 1.5}', '{"d": "2020-02-30"}', '{"a": 5}', '{"a": {"b": 1}}', '[{"a": "b"}]', "text", "", '{"a": "b"', "null"]
    lines = spark.createDataFrame([(line,) for line in [*good, *bad]], "value string")
    rows = site_import.parse_lines(lines, schema).collect()
    assert {r[site_import.RECORD] for r in rows} == {None, *bad}
    fitting = normalised((r.a, r.n, r.x, r.d and str(r.d)) for r in rows if r[site_import.RECORD] is None)
    assert fitting == normalised(good.values())
