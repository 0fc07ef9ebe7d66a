"""The shape shared by every single-table job.

read -> input snapshot -> transform -> typed overwrite of the target ->
output snapshot of what was written.

The output snapshot is taken from the written table, so it shows exactly the
stored rows and the transform runs once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources import sinks


@dataclass(frozen=True)
class Snapshots:
    """Where and under which run time a job writes its text snapshots."""

    root: str
    run_time: dt.datetime


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def take_slice(df: DataFrame, n: int, order_by: str | None = None) -> DataFrame:
    """``n`` rows of ``df``: any ``n`` rows, or the first ``n`` in ``order_by``
    (ascending, NULLs first)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.asc_nulls_first(order_by)).limit(n)


def run_table_job(source: DataFrame, transform: Callable[[DataFrame], DataFrame],
                  target: str, schema: T.StructType, *, label: str,
                  snapshots: Snapshots | None = None) -> DataFrame:
    """Run one table job and return the written table, read back.

    A target that the source reads from is refused before anything is
    written, snapshots included.
    """
    if sinks.reads_from(source, target):
        raise sinks.UnsafeOverwrite(f"refusing to overwrite {target}: it is an input of the job")
    if snapshots is not None:
        sinks.write_snapshot(source, snapshots.root, snapshots.run_time, f"{label}_input")
    sinks.overwrite_table(transform(source), target, schema)
    written = source.sparkSession.read.parquet(target)
    if snapshots is not None:
        sinks.write_snapshot(written, snapshots.root, snapshots.run_time, f"{label}_output")
    return written


def row_counts(spark, tables: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` of written tables, read back from storage."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
