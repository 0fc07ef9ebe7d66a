"""Bringing curated tables up to date by rewriting only what changed.

A refreshed table is stored in buckets by a hash of its key, one folder each.  A refresh
compares the rows of every key with the stored ones by fingerprint and rewrites the
buckets that hold a difference.  It always compares with what is really stored, so a
run that was stopped half-way is completed by running it again.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.jobs.curation import TABLE_JOBS
from larder.operators import normalize
from larder.plans.curated import ReviewSite
from larder.session import run_folder
from larder.sources import sinks
from larder.sources.tables import typed

BUCKETS = 32


class Changes(NamedTuple):
    """Keys with rows only afterwards, with different rows, and with rows only before."""

    added: int
    changed: int
    removed: int


def _fingerprint(columns: list[str], seed: int) -> Column:
    """A hash of a row; which columns are NULL counts too."""
    missing = reduce(lambda bits, c: bits * 2 + F.col(c).isNull().cast("long"), columns, F.lit(0).cast("long"))
    return F.xxhash64(F.lit(seed), missing, *columns).cast("decimal(38,0)")


def stored_table(spark: SparkSession, target: str, schema: T.StructType, buckets: int = BUCKETS) -> DataFrame:
    """The table at ``target`` with its bucket numbers; empty if there is none yet."""
    bucket = f"bucket_of_{buckets}"
    wanted = T.StructType([*schema.fields, T.StructField(bucket, T.IntegerType())])
    try:
        stored = spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], wanted)
    if stored.columns != wanted.names:
        raise ValueError(f"{target} has columns {stored.columns}, not {wanted.names}")
    return stored


def refresh_table(rows: DataFrame, key: str, target: str, schema: T.StructType, buckets: int = BUCKETS) -> Changes:
    """Make the table at ``target`` hold ``rows``, writing only buckets with differences.

    Rows of a key may come in any order, but repeats count.  The number of buckets stays
    what it was when the table was first written.
    """
    spark = rows.sparkSession
    if sinks.reads_from(rows, target):
        raise sinks.UnsafeOverwrite(f"refusing to refresh {target}: it is an input of the rows")
    bucket = f"bucket_of_{buckets}"
    new = typed(rows, schema).withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))

    def prints(df: DataFrame, sign: int) -> DataFrame:
        return df.select(bucket, key, *[(sign * _fingerprint(schema.names, seed)).alias(f"_{seed}") for seed in (1, 2)],
                         *[F.lit(int(sign == s)).alias(n) for s, n in ((1, "_new"), (-1, "_old"))])

    both = prints(new, 1).unionByName(prints(stored_table(spark, target, schema, buckets), -1))
    keys = both.groupBy(bucket, key).agg(*[F.sum(c).alias(c) for c in ("_1", "_2", "_new", "_old")]).where(
        "_1 != 0 OR _2 != 0 OR _new != _old")
    kinds = [F.count_if(condition) for condition in (F.col("_old") == 0, (F.col("_old") > 0) & (F.col("_new") > 0), F.col("_new") == 0)]
    found = {r[0]: Changes(*r[1:]) for r in keys.groupBy(bucket).agg(*kinds).collect()}
    if found:
        new.where(F.col(bucket).isin(*found)).hint("rebalance", bucket).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(target)
        # A bucket that lost all its rows gets no file from the write above.
        if any(c.removed for c in found.values()):
            filled = {r[0] for r in new.where(F.col(bucket).isin(*found)).select(bucket).distinct().collect()}
            for empty in found.keys() - filled:
                spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{target}/{bucket}={empty}")
    return Changes(*map(sum, zip(*found.values(), strict=True))) if found else Changes(0, 0, 0)


def refresh_reviews_job(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Bring the curated review-side tables under ``target_root`` up to date with the raw tables.

    Returns the keys added, changed and removed per table.  The first run builds the tables.
    User profiles are written only after the other three tables succeeded.
    """
    base = (target_root or run_folder(spark, root)).rstrip("/")
    users = ReviewSite(spark, root).users
    tables = [(job.table, job.transform(job.source(spark, root)), job.schema) for job in (
        TABLE_JOBS[name] for name in ("business_name_job", "friend_edges_job", "elite_years_job"))]
    tables.append(("user_profile", normalize.user_profile(users), schemas.USER_PROFILE))
    changes = [(name, *refresh_table(rows, "business_id" if name == "business" else "user_id", f"{base}/{name}", schema))
               for name, rows, schema in tables]
    return spark.createDataFrame(changes, "table_name string, added bigint, changed bigint, removed bigint")
