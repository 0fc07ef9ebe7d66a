"""Writing tables and snapshots.

* :func:`write_snapshot` dumps a stage's rows as JSON lines under
  ``root/YYYY_MM_DD_HH_MM_SS/label`` with NULL fields kept, for inspecting a
  job before and after its transform.
* :func:`overwrite_table` replaces a Parquet table with rows typed by a
  declared schema, refusing a target that the rows are read from (Spark would
  delete the input before reading it).
* :func:`create_table` stores rows under a new location and fails if one exists.
* :func:`promote_table` copies a staged table to its final location.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.sources.tables import typed


class UnsafeOverwrite(ValueError):
    """The target of a write is also one of its inputs."""


def run_stamp(run_time: dt.datetime) -> str:
    """Folder name of a run: its time to the second, ``YYYY_MM_DD_HH_MM_SS``."""
    return run_time.strftime("%Y_%m_%d_%H_%M_%S")


def snapshot_path(root: str, run_time: dt.datetime, label: str) -> str:
    return posixpath.join(root.rstrip("/"), run_stamp(run_time), label)


def write_snapshot(df: DataFrame, root: str, run_time: dt.datetime, label: str) -> str:
    """Write ``df`` as JSON lines (NULLs written as null) and return the folder."""
    path = snapshot_path(root, run_time, label)
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot folder back with the schema of the stage it came from."""
    return spark.read.schema(schema).json(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full: with its file system, absolute, without dot segments."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    full = system.makeQualified(place).toUri()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{posixpath.normpath(full.getPath())}"


def same_place(spark: SparkSession, one: str, other: str) -> bool:
    """True when one of two paths is the other or lies in it."""
    a, b = (qualified(spark, p).rstrip("/") + "/" for p in (one, other))
    return a.startswith(b) or b.startswith(a)


def input_roots(df: DataFrame) -> list[str]:
    """The files and folders that the plan of ``df`` scans, as they were given to the reader."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots: list[str] = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def reads_from(df: DataFrame, target: str) -> bool:
    """True when writing to ``target`` would touch anything that ``df`` reads."""
    return any(same_place(df.sparkSession, root, target) for root in input_roots(df))


def overwrite_table(df: DataFrame, target: str, schema: T.StructType | None = None) -> str:
    """Replace the Parquet table at ``target`` with ``df`` (typed by ``schema``).

    Refuses, before writing anything, a target that ``df`` reads from.
    """
    if reads_from(df, target):
        raise UnsafeOverwrite(f"refusing to overwrite {target}: it is an input of the rows")
    rows = typed(df, schema) if schema is not None else df
    rows.write.mode("overwrite").parquet(target)
    return target


def create_table(df: DataFrame, target: str, schema: T.StructType | None = None) -> str:
    """Store ``df`` at a new location; fails if something is already there."""
    rows = typed(df, schema) if schema is not None else df
    rows.write.mode("errorifexists").parquet(target)
    return target


def create_sorted_table(df: DataFrame, target: str, keys: list[str], schema: T.StructType) -> str:
    """Store ``df`` at a new location in order of ``keys``, for lookups by the first of them.

    Each file holds a range of keys and knows its least and greatest, and a Bloom filter tells
    which keys between them it lacks, so readers skip nearly all other files.  Further keys
    spread rows that share the first one over several files.
    """
    rows = typed(df, schema).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows.write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{keys[0]}", "true").parquet(target)
    return target


def promote_table(spark: SparkSession, staged: str, final: str) -> DataFrame:
    """Copy the staged table to ``final``, replacing it, and return ``final``."""
    if same_place(spark, staged, final):
        raise UnsafeOverwrite(f"refusing to promote {staged} onto itself")
    rows = spark.read.parquet(staged)
    overwrite_table(rows, final)
    return spark.read.parquet(final)
