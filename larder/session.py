"""Session settings and shared storage locations.

The library never creates its own session inside a query: callers pass one in.
``build_session`` is a convenience for command-line runs and tests.  Storage
for job outputs and lineage checkpoints comes from the session's settings, so
on a cluster both point at shared storage:

* ``spark.checkpoint.dir`` - where iterative jobs cut their lineage;
* ``larder.output.dir`` - root for tables written by the registered jobs,
  defaulting to ``spark.sql.warehouse.dir``, or on a cluster without a warehouse
  folder of its own to the checkpoint folder.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "larder.output.dir"

# Settings every run of the library relies on: ANSI-safe expressions are used
# throughout, so only time zone and adaptive execution matter here.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "larder", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs that are run without a target.

    Spark's default warehouse is a folder on the driver's machine, which the others may
    not see.  On a cluster, tables go beside the checkpoints then, whose folder all machines
    share; without one, jobs refuse to scatter their output.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local") and root.rstrip("/") == f"file:{os.getcwd()}/spark-warehouse":
        root = _configured_checkpoints(spark) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError(f"set {OUTPUT_DIR_KEY} to a folder that all machines share")
    return root.rstrip("/")


def _configured_checkpoints(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")


def run_folder(spark: SparkSession, tables_root: str) -> str:
    """A new folder under :func:`output_root` for one run over ``tables_root``.

    No two runs share a folder, so any jobs can run side by side.
    """
    name = posixpath.basename(tables_root.rstrip("/")) or "tables"
    return posixpath.join(output_root(spark), "larder", f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared home and return it.

    Uses the context's directory if one is set, else ``spark.checkpoint.dir``
    from the session; only when neither exists does it fall back to a folder
    under :func:`output_root`.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = _configured_checkpoints(spark) or posixpath.join(output_root(spark), "larder", "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
