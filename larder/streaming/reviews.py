"""Structured Streaming jobs over arriving review files.

Review files land in a folder; each job reads them as a stream in the
declared review schema and keeps its own progress and state in a checkpoint
folder, so it can be stopped and restarted at any point.

Sinks are written per micro-batch into ``batch_id=<n>`` folders of a Parquet
table.  A replayed batch (after a failure) rewrites exactly its own folder,
so output is exactly-once without a transactional table format:

* :func:`ingest_reviews` appends each new review once (streaming
  deduplication on ``review_id``) and quarantines reviews without a rating;
* :func:`daily_business_reviews` and :func:`business_ratings` keep running
  aggregates in state and write, per batch, the groups that changed; the
  current table is the latest row of each group (:func:`current_rows`), and old
  batches are folded into one table, so that reading it does not get slower
  with every batch (:func:`fold_batches`);
* :func:`weekly_reviews` counts reviews per business and week with a
  watermark: a week is written once the watermark passes its end, and
  reviews arriving later than the allowance are dropped.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.functions import columns as C
from larder.session import run_folder
from larder.sources.tables import complete, marked

# Old batches are folded once so many of them wait for it.
FOLD_EVERY = 50

DAILY = schemas.schema_from("business_id string, date date, reviews bigint, avg_stars double")
RATINGS = schemas.schema_from("business_id string, reviews bigint, avg_stars double, last_date date")


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review files at ``path`` (a folder, or a pattern of names) as a stream.

    Files are read with the declared review schema; a file that lacks a column
    or whose columns have other types fails the batch that reads it.
    """
    reader = spark.readStream.schema(marked(schemas.REVIEW))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return complete(reader.parquet(path), schemas.REVIEW)


def _batch_folder(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"batch_id={batch_id}")


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows written to a per-batch table, with their ``batch_id``."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(with_batch).option("basePath", table).parquet(
            posixpath.join(table, "batch_id=*")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has been written yet: the table is empty.
        return spark.createDataFrame([], with_batch)


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of each key from the latest batch that wrote it."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def _folders_with(spark: SparkSession, pattern: str) -> list[str]:
    """The names of the folders that hold the files matching ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().getName() for status in found or []]


def _last_fold(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """The last batch in the newest complete fold and that fold's folder; ``(-1, None)`` without one."""
    # Spark writes the marker last, so a fold that was stopped half-way has none.
    folds = [(int(name.split("-")[0]), name) for name in _folders_with(spark, f"{table}/folded/*/_SUCCESS")]
    upto, name = max(folds, default=(-1, None))
    return upto, name and f"{table}/folded/{name}"


def current_rows(spark: SparkSession, table: str, schema: T.StructType, keys: list[str],
                 upto: int | None = None) -> DataFrame:
    """The latest row of each key, as of batch ``upto`` or now: from the newest fold and the batches after it."""
    folded, fold = _last_fold(spark, table)
    rows = read_batches(spark, table, schema).where(F.col("batch_id") > folded)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    if fold:
        rows = rows.unionByName(spark.read.schema(schema).parquet(fold).withColumn("batch_id", F.lit(folded).cast("long")))
    return latest_per_key(rows, keys, [name for name in schema.names if name not in keys])


def fold_batches(spark: SparkSession, table: str, schema: T.StructType, keys: list[str],
                 every: int = FOLD_EVERY) -> int | None:
    """Store the latest row of each key as one table if ``every`` batches or more wait for it.

    Returns the last batch folded, or None if too few wait.  The newest batch is left out, since
    a stream that was stopped may write it again.  Nothing is removed: folded batches and
    older folds are no longer read, and the table's owner may delete them.
    """
    batches = [int(name.split("=")[1]) for name in _folders_with(spark, f"{table}/batch_id=*/_SUCCESS")]
    upto = max(batches, default=0) - 1
    if upto - _last_fold(spark, table)[0] < every:
        return None
    current_rows(spark, table, schema, keys, upto).write.parquet(f"{table}/folded/{upto}-{uuid.uuid4().hex}")
    return upto


def _run(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
         output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_reviews(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Append every new review once to ``table``; unrated ones to ``quarantine``."""
    unique = stream.dropDuplicates(["review_id"])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Both writes read the batch; kept, it is read and deduplicated once.
        df.persist()
        _write_batch(df.where(F.col("stars").isNotNull()), table, batch_id)
        _write_batch(df.where(F.col("stars").isNull()), quarantine, batch_id)
        df.unpersist()

    _run(unique, checkpoint, on_batch)


def _rated(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["review_id"]).where(F.col("stars").isNotNull())


def daily_business_reviews(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running review count and mean rating per business and day.

    No watermark: a late review still updates its day.
    """
    counts = _rated(stream).groupBy("business_id", "date").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )
    _run(counts, checkpoint, lambda df, batch_id: _write_batch(df, table, batch_id), "update")


def business_ratings(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running review count, mean rating and latest review date per business."""
    totals = _rated(stream).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"),
        F.max("date").alias("last_date"),
    )
    _run(totals, checkpoint, lambda df, batch_id: _write_batch(df, table, batch_id), "update")


def weekly_reviews(stream: DataFrame, table: str, checkpoint: str,
                   lateness: str = "14 days") -> None:
    """Reviews per business and week (weeks start on Monday), closed by a watermark.

    Reviews are deduplicated within the watermark, so the state of both
    operators stays bounded by the lateness allowance.
    """
    # The review day as its UTC midnight, independent of the session time zone.
    timed = stream.withColumn("event_time", F.timestamp_seconds(F.unix_date("date").cast("long") * 86400))
    unique = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["review_id"])
    # Epoch day 0 is a Thursday; shifting windows by 4 days starts them on Monday.
    weeks = unique.groupBy(F.window("event_time", "7 days", "7 days", "4 days").alias("week"), "business_id").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    rows = weeks.select(
        "business_id",
        C.utc_date(F.col("week.start")).alias("week_start"),
        F.date_sub(C.utc_date(F.col("week.end")), 1).alias("week_end"),
        "reviews",
    )
    _run(rows, checkpoint, lambda df, batch_id: _write_batch(df, table, batch_id), "append")


# ---------------------------------------------------------------------------
# The jobs over a table folder: the review table read as a stream.
#
# Each keeps its progress, state and output under ``state``.  Given the folder of
# an earlier run, a job goes on where that one stopped; by default it starts anew.


def _review_table_stream(spark: SparkSession, root: str) -> DataFrame:
    # As a pattern, the path fits a single file as well as a folder of part files.
    return review_stream(spark, f"{root.rstrip('/')}/review.parque[t]")


def _ingested(spark: SparkSession, root: str, state: str | None, part: str) -> DataFrame:
    base = state or run_folder(spark, root)
    ingest_reviews(_review_table_stream(spark, root), f"{base}/review", f"{base}/quarantine", f"{base}/_checkpoint")
    return read_batches(spark, f"{base}/{part}", schemas.REVIEW).drop("batch_id")


def review_stream_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streams the review table into the curated review table and returns it."""
    return _ingested(spark, root, state, "review")


def review_stream_quarantine(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streams the review table through ingestion and returns the quarantined
    reviews: those without a rating, once per review_id."""
    return _ingested(spark, root, state, "quarantine")


def business_daily_reviews_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streams the review table into per-business daily counts and returns them."""
    base = state or run_folder(spark, root)
    daily_business_reviews(_review_table_stream(spark, root), f"{base}/table", f"{base}/_checkpoint")
    fold_batches(spark, f"{base}/table", DAILY, ["business_id", "date"])
    return current_rows(spark, f"{base}/table", DAILY, ["business_id", "date"])


def business_rating_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streams the review table into running business ratings and returns them."""
    base = state or run_folder(spark, root)
    business_ratings(_review_table_stream(spark, root), f"{base}/table", f"{base}/_checkpoint")
    fold_batches(spark, f"{base}/table", RATINGS, ["business_id"])
    return current_rows(spark, f"{base}/table", RATINGS, ["business_id"])


def weekly_reviews_with_watermark(spark: SparkSession, root: str, lateness: str = "14 days",
                                  state: str | None = None) -> DataFrame:
    """Streams the review table into closed weekly counts per business."""
    base = state or run_folder(spark, root)
    weekly_reviews(_review_table_stream(spark, root), f"{base}/table", f"{base}/_checkpoint", lateness)
    schema = schemas.schema_from("business_id string, week_start date, week_end date, reviews bigint")
    return read_batches(spark, f"{base}/table", schema).drop("batch_id")


# The final state of each exact stream, restated over the whole table.
REVIEW_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM review WHERE stars IS NOT NULL"

REVIEW_STREAM_QUARANTINE_SQL = "SELECT DISTINCT * FROM review WHERE stars IS NULL"

BUSINESS_DAILY_REVIEWS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM review WHERE stars IS NOT NULL)
SELECT business_id, date, count(*) AS reviews, avg(stars) AS avg_stars
FROM r GROUP BY business_id, date
"""

BUSINESS_RATING_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM review WHERE stars IS NOT NULL)
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars, max(date) AS last_date
FROM r GROUP BY business_id
"""
