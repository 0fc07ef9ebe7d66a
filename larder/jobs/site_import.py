"""Importing the review site's text download: one JSON object per line."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.session import run_folder
from larder.sources import sinks

SITE_TABLES = ("business", "user_raw", "review")
RECORD = "_record"


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Lines of text as rows of ``schema``; :data:`RECORD` holds the text of a line that does not fit, else NULL.

    A field may be missing or null; text fields take only text, and dates are written YYYY-MM-DD.
    """
    marked = T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])
    row = F.from_json("value", marked, {"columnNameOfCorruptRecord": RECORD, "mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd"})
    # Spark would read numbers and objects as text, and a list as its first object.
    texts = T.MapType(T.StringType(), T.VariantType())
    kinds = F.from_json("value", texts)
    text_fields = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    misfit = F.lit(False)
    for name in text_fields:
        kind = F.schema_of_variant(F.try_element_at(kinds, F.lit(name)))
        misfit = misfit | F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))
    is_object = F.coalesce(F.col("value").rlike(r"^\s*\{"), F.lit(False))
    parsed = lines.select("value", row.alias("row"), (~is_object | misfit).alias("misfit"))
    return parsed.select(*[F.col("row")[f].alias(f) for f in schema.names],
                         F.coalesce(F.col("row")[RECORD], F.when(F.col("misfit") | F.col("row").isNull(), F.col("value"))).alias(RECORD))


def import_site(spark: SparkSession, text_root: str, target_root: str | None = None) -> DataFrame:
    """Import the tables under ``text_root/<table>`` and return the written review table.

    Each table is written as ``<target_root>/<table>`` with its declared types.  Lines that are no
    JSON object, or hold a value that its column cannot, go to ``<target_root>/quarantine/<table>``
    with their text.  Existing output is replaced.
    """
    target = (target_root or run_folder(spark, text_root)).rstrip("/")
    for name in SITE_TABLES:
        source = f"{text_root.rstrip('/')}/{name}"
        for part in (name, f"quarantine/{name}"):
            if sinks.same_place(spark, source, f"{target}/{part}"):
                raise sinks.UnsafeOverwrite(f"refusing to write {part} over the download")
        read = parse_lines(spark.read.option("lineSep", "\n").text(source), schemas.RAW[name]).persist(StorageLevel.DISK_ONLY)
        sinks.overwrite_table(read.where(F.col(RECORD).isNull()).drop(RECORD), f"{target}/{name}", schemas.RAW[name])
        sinks.overwrite_table(read.where(F.col(RECORD).isNotNull()), f"{target}/quarantine/{name}")
        read.unpersist()
    return spark.read.parquet(f"{target}/review")
