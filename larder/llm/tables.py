"""What the corpus operators share: reading tables, cutting lineage, sized joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir

# Most rows of a join side that is sent whole to every executor; with the few
# narrow columns it has here, that is at most some tens of megabytes.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and written as a table of its own to the same folder.

    Takes a fraction of the space of :func:`settled`, and Spark knows the size of what it reads back.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A settled join side: broadcast if it has at most ``most`` rows, else left to a shuffle."""
    return F.broadcast(df) if df.count() <= most else df
