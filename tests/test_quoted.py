"""Quoted text read by several tasks gives the records that one reader finds."""

import csv
import io
import random

import pytest

from larder import schemas
from larder.sources import quoted
from larder.sources.tables import SchemaMismatch

SCHEMA = schemas.schema_from("id bigint, a string, b string, c bigint")


@pytest.fixture
def small_blocks(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key in keys:
        spark.conf.unset(key)


def _text(rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_NOTNULL)
    writer.writerow(SCHEMA.names)
    writer.writerows(rows)
    return out.getvalue()


def test_many_tasks_read_one_file(spark, tmp_path, small_blocks):
    rng = random.Random(1)
    # Made-up text full of quotes, commas and line breaks, and one field longer than several blocks.
    rows = [(i, "".join(rng.choice('ab ",\\\né') for _ in range(rng.randrange(40))), None if i % 7 == 0 else "x", i * i) for i in range(200)]
    rows[50] = (50, 'long "text"\n' * 100, "", None)
    for part, chosen in enumerate((rows[:150], rows[150:])):
        (tmp_path / f"part-{part}.csv").write_text(_text(chosen), newline="")
    records = quoted.read_records(spark, str(tmp_path), SCHEMA.names)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    got = records.select(*quoted.parsed(records.text, records.whole, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [(*r, None) for r in rows]


def test_text_is_read_once_if_no_record_crosses_blocks(spark, tmp_path, small_blocks):
    # Made-up text whose line breaks inside quotes all lie within blocks, so no record crosses.
    rows = [(i, "a\nb" if i == 1 else "x", None, i) for i in range(200)]
    (tmp_path / "t.csv").write_text(_text(rows), newline="")
    records = quoted.read_records(spark, str(tmp_path), SCHEMA.names)
    got = records.select(*quoted.parsed(records.text, records.whole, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == [(*r, None) for r in rows]
    assert records._jdf.queryExecution().optimizedPlan().toString().count("Relation [value") == 1


def test_records_that_do_not_fit(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,a,b,c\n1,x,y,2\r\n2,x,y,many\n3,x\n4,x,y,4,5\n5,"never closed\n6,x,y,6\n', newline="")
    records = quoted.read_records(spark, str(tmp_path), SCHEMA.names)
    got = {r[quoted.RECORD] for r in records.select(*quoted.parsed(records.text, records.whole, SCHEMA)).collect()}
    assert got == {None, "2,x,y,many", "3,x", "4,x,y,4,5", '5,"never closed\n6,x,y,6'}


def test_swapped_columns_are_an_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,b,a,c\n1,x,y,2\n")
    with pytest.raises(SchemaMismatch):
        quoted.read_records(spark, str(tmp_path), SCHEMA.names)
