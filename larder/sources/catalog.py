"""Tables under qualified names, such as ``dataset1.menu``.

A name points to a folder of Parquet files.  Replacing a table writes the new
rows to a folder of their own and then moves the name, so a failed write leaves
the old table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.session import run_folder
from larder.sources import sinks


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """The table with the qualified ``name``."""
    return spark.table(_quoted(name))


def point_to(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make ``name`` stand for the Parquet files in ``folder`` and return the table.

    A name that stood for other files leaves them where they are.  It moves in one step if the
    columns stay the same; otherwise it is missing for a moment.  Tables whose files would go
    with their name are not replaced.
    """
    namespace = name.rpartition(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)}")
    location = sinks.qualified(spark, folder)
    if spark.catalog.tableExists(_quoted(name)):
        if spark.catalog.getTable(_quoted(name)).tableType == "MANAGED":
            raise sinks.UnsafeOverwrite(f"refusing to replace {name}: its files would be deleted")
        if read_named(spark, name).schema == spark.read.parquet(folder).schema:
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION :location", {"location": location})
            spark.catalog.refreshTable(_quoted(name))
            return read_named(spark, name)
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.catalog.createTable(_quoted(name), path=location, source="parquet")
    return read_named(spark, name)


def publish(rows: DataFrame, name: str, schema: T.StructType | None = None, folder: str | None = None) -> DataFrame:
    """Store ``rows`` and give them the qualified ``name``, replacing that table.

    Refuses rows that are read from the same table.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(_quoted(name)):
        for current in sinks.input_roots(read_named(spark, name)):
            if sinks.reads_from(rows, current):
                raise sinks.UnsafeOverwrite(f"refusing to replace {name}: it is an input of the rows")
    target = folder or f"{run_folder(spark, name)}/{name}"
    sinks.create_table(rows, target, schema)
    return point_to(spark, name, target)
