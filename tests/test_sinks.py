"""Snapshots, typed overwrites and promotion on a fresh folder per test."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException

from conftest import data_dir
from larder import schemas
from larder.jobs import curation
from larder.sources import sinks
from larder.sources.tables import SchemaMismatch, conform, typed


def test_snapshot_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None)], "id bigint, name string")
    path = sinks.write_snapshot(df, str(tmp_path), dt.datetime(2020, 1, 2, 3, 4, 5), "stage")
    assert path.endswith("2020_01_02_03_04_05/stage")
    lines = [line for f in os.listdir(path) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    assert json.loads(lines[0]) == {"id": 1, "name": None}
    assert sinks.read_snapshot(spark, path, df.schema).collect() == df.collect()


def test_overwrite_refuses_its_own_input(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.range(3).write.parquet(target)
    with pytest.raises(sinks.UnsafeOverwrite):
        sinks.overwrite_table(spark.read.parquet(target), target)
    assert spark.read.parquet(target).count() == 3


def test_a_new_table_replaces_none(spark, tmp_path):
    target = str(tmp_path / "t")
    sinks.create_table(spark.range(3), target)
    with pytest.raises(AnalysisException):
        sinks.create_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_text_that_is_no_year_is_an_error(spark):
    years = spark.createDataFrame([("u1", "2012"), ("u2", "20x4")], "user_id string, elite string")
    assert typed(years.where("user_id = 'u1'"), schemas.ELITE).collect() == [("u1", 2012)]
    with pytest.raises(Exception, match="elite is not bigint: 20x4"):
        typed(years, schemas.ELITE).collect()


def test_conform_rejects_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id string, name string")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.FRIEND)
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.schema_from("id bigint, name string"))


def test_dish_range_job_rerun_and_promotion(spark, tmp_path):
    root = data_dir("sf0.001")
    target = str(tmp_path / "dish")
    snaps = curation.Snapshots(str(tmp_path / "snap"), dt.datetime(2021, 5, 6, 7, 8, 9))
    first = curation.dish_range_job(spark, root, target=target, snapshots=snaps).collect()
    second = curation.dish_range_job(spark, root, target=target, snapshots=snaps).collect()
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert len(first) == spark.read.parquet(f"{root}/dish.parquet").count()
    assert os.path.isdir(tmp_path / "snap" / "2021_05_06_07_08_09" / "dish_input")
    final = str(tmp_path / "final")
    promoted = sinks.promote_table(spark, target, final)
    assert promoted.count() == len(first)
    with pytest.raises(sinks.UnsafeOverwrite):
        sinks.promote_table(spark, final, final)


def test_curate_menus_job_counts(spark, tmp_path):
    root = data_dir("sf0.001")
    snaps = curation.Snapshots(str(tmp_path / "snap"), dt.datetime(2021, 1, 1))
    counts = {r.table_name: r.row_count for r in
              curation.curate_menus_job(spark, root, target_root=str(tmp_path / "c"), snapshots=snaps).collect()}
    assert set(counts) == {"dish", "menu", "location", "currency", "menu_page", "menu_item"}
    again = {r.table_name: r.row_count for r in
             curation.curate_menus_job(spark, root, target_root=str(tmp_path / "c"), snapshots=snaps).collect()}
    assert counts == again


def test_user_profiles_wait_for_the_other_review_tables(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    snaps = curation.Snapshots(str(tmp_path / "snap"), dt.datetime(2021, 1, 1))

    def broken(*args, **kwargs):
        raise RuntimeError("elite years could not be written")

    monkeypatch.setattr(curation, "elite_years_job", broken)
    with pytest.raises(RuntimeError):
        curation.curate_reviews_job(spark, root, target_root=str(tmp_path / "c"), snapshots=snaps)
    assert os.path.isdir(tmp_path / "c" / "business")
    assert not os.path.exists(tmp_path / "c" / "user_profile")


def test_dish_job_refuses_its_own_input_as_target(spark, tmp_path):
    import shutil

    root = tmp_path / "tables"
    root.mkdir()
    shutil.copy(os.path.join(data_dir("sf0.001"), "dish.parquet"), root / "dish.parquet")
    before = (root / "dish.parquet").stat().st_size
    with pytest.raises(sinks.UnsafeOverwrite):
        curation.dish_range_job(spark, str(root), target=str(root / "dish.parquet"),
                                snapshots=curation.Snapshots(str(tmp_path / "snap"), dt.datetime(2021, 1, 1)))
    assert (root / "dish.parquet").stat().st_size == before
    assert not (tmp_path / "snap").exists()
    assert spark.read.parquet(str(root / "dish.parquet")).count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "dish.parquet")).count()


def test_command_line_curates_reviews(spark, tmp_path, capsys):
    from larder.__main__ import main

    main(["curate-reviews", data_dir("sf0.001"), str(tmp_path / "curated")])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"business", "friend", "elite", "user_profile"}
    assert int(printed["user_profile"]) == spark.read.parquet(str(tmp_path / "curated" / "user_profile")).count()


def test_preview_never_writes_the_curated_dish_table(spark, tmp_path):
    root = data_dir("sf0.001")
    spark.conf.set("larder.curated.dir", str(tmp_path))
    try:
        with pytest.raises(sinks.UnsafeOverwrite):
            curation.dish_range_preview(spark, root, target=str(tmp_path / "dish"))
    finally:
        spark.conf.unset("larder.curated.dir")
    rows = curation.dish_range_preview(spark, root, n=7).collect()
    assert len(rows) == 7 and all(r.range is not None for r in rows)


@pytest.mark.parametrize("spelling", ["plain", "relative", "uri", "dots", "inside", "above"])
def test_no_spelling_of_the_input_is_overwritten(spark, tmp_path, spelling):
    folder = tmp_path / "with space & 100%"
    target = str(folder / "t")
    spark.range(3).write.parquet(target)
    other = {
        "plain": target, "relative": os.path.relpath(target), "uri": f"file:{target}", "dots": f"{folder}/x/../t/",
        "inside": f"{target}/part", "above": str(folder),
    }[spelling]
    rows = spark.read.parquet(target)
    with pytest.raises(sinks.UnsafeOverwrite):
        sinks.overwrite_table(rows.where("id > 0"), other)
    with pytest.raises(sinks.UnsafeOverwrite):
        sinks.promote_table(spark, target, other)
    assert spark.read.parquet(target).count() == 3


def test_values_are_cast_on_write_and_never_lost(spark, tmp_path):
    years = spark.createDataFrame([("u", "2012"), ("v", None)], "user_id string, elite string")
    sinks.overwrite_table(years, str(tmp_path / "elite"), schemas.ELITE)
    written = spark.read.parquet(str(tmp_path / "elite"))
    assert written.schema == schemas.ELITE
    assert sorted(written.collect(), key=repr) == [("u", 2012), ("v", None)]
    with pytest.raises(Exception, match="elite is not bigint: soon"):
        sinks.overwrite_table(spark.createDataFrame([("u", "soon")], years.schema), str(tmp_path / "bad"), schemas.ELITE)
    with pytest.raises(SchemaMismatch):
        sinks.overwrite_table(years.drop("elite"), str(tmp_path / "bad"), schemas.ELITE)


def test_times_without_zone_count_as_utc(spark):
    frame = spark.sql("SELECT TIMESTAMP_NTZ'2015-06-13 23:30:00.000001' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = conform(frame, schemas.schema_from("t timestamp")).selectExpr("unix_micros(t) AS t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == 1434238200000001


def test_jobs_run_side_by_side(spark):
    from concurrent.futures import ThreadPoolExecutor

    from larder.streaming import reviews as streams

    root = data_dir("sf0.001")
    jobs = [curation.curate_reviews_job, curation.business_name_job, curation.curate_reviews_job,
            streams.review_stream_ingest, streams.review_stream_quarantine]
    with ThreadPoolExecutor(len(jobs)) as pool:
        results = [f.result().collect() for f in [pool.submit(job, spark, root) for job in jobs]]
    assert sorted(results[0]) == sorted(results[2])
    assert all(results[:4])


def _part_files(folder, name, spoil):
    """A table as a folder of two part files, the second changed by ``spoil``."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    where = folder / "tables" / f"{name}.parquet"
    where.mkdir(parents=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), where / "part-0.parquet")
    pq.write_table(spoil(table.slice(half)), where / "part-1.parquet")
    return str(folder / "tables")


def test_every_part_file_is_read_and_checked(spark, tmp_path):
    import pyarrow as pa

    from larder.plans import steps
    from larder.streaming import reviews as streams

    whole = data_dir("sf0.001")
    good = _part_files(tmp_path / "good", "review", lambda t: t)
    for job in (curation.review_load, streams.review_stream_ingest, streams.business_rating_stream,
                streams.business_daily_reviews_stream, streams.weekly_reviews_with_watermark):
        assert sorted(job(spark, good).collect(), key=repr) == sorted(job(spark, whole).collect(), key=repr), job
    lacking = _part_files(tmp_path / "lacking", "review", lambda t: t.drop_columns(["stars"]))
    mistyped = _part_files(tmp_path / "mistyped", "review", lambda t: t.set_column(3, "stars", pa.array(["x"] * t.num_rows)))
    for root in (lacking, mistyped):
        for job in (curation.review_load, streams.review_stream_ingest):
            with pytest.raises(Exception):
                job(spark, root).collect()
    with pytest.raises(Exception, match="a file lacks column name"):
        steps.read_dish_table(spark, _part_files(tmp_path / "dish", "dish", lambda t: t.drop_columns(["name"]))).collect()
