"""Reading comma-separated text with line breaks inside quotes, many tasks to a file.

A task that starts in the middle of a file cannot tell whether it is inside a quoted
field: a line break there may end a record or belong to its text.  Counting settles it.
The quotes before a place are odd in number exactly if the place is inside quotes, so
the first pass counts them per block of each file, and the second joins each block's lines
to records.  Only the one record that crosses from a block to the next is put together
afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.tables import SchemaMismatch

# Fields are quoted where needed and quotes doubled; an empty field is NULL, or '' if it is quoted.
FIELD_FORMAT = {
    "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC", "mode": "PERMISSIVE",
}
RECORD = "_record"

_PIECES = "file long, block long, n long, text string, starts boolean, ends boolean"


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and at the ends of a block the pieces of records that cross them.

    Lines come in order, and a block's lines all come to one task.
    """
    place, n, held, inside, starts = None, 0, [], False, True
    rows: list[tuple] = []

    def piece(ends: bool) -> tuple:
        return (*place, n, "\n".join(held), starts, ends)

    def packed() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        names = [field.split()[0] for field in _PIECES.split(", ")]
        columns = [*zip(*rows, strict=True)] or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for file, block, opened, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (file, block) != place:
                if held:
                    rows.append(piece(False))
                place, n, held, inside, starts = (file, block), 0, [], opened, not opened
            held.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                rows.append(piece(True))
                n, held, starts = n + 1, [], True
        yield packed()
        rows.clear()
    if held:
        rows.append(piece(False))
    yield packed()


def read_records(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """``(text, whole)``: every record of the files at ``path``, without their header lines.

    Each file must start with a header that holds ``names`` in this order, else
    :class:`SchemaMismatch`.  ``whole`` is false for a last record whose quotes never close.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes")
    # One row per block of some megabytes; the first line of a block is the first that its task sees.
    blocks = lines.groupBy("file", "block").agg(quotes, F.first("value").alias("line")).persist()
    try:
        for (header,) in blocks.where("block = 0").select("line").distinct().collect():
            found = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]), [])
            if found != names:
                raise SchemaMismatch(f"header {found} is not {names}")
        before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.coalesce(F.sum("quotes").over(before), F.lit(0))
        opened = spark.createDataFrame(blocks.select(
            "file", "block", (earlier % 2 == 1).alias("inside"), ((earlier + F.col("quotes")) % 2 == 1).alias("left_open")).toArrow())
    finally:
        blocks.unpersist()

    def pieces(chosen: DataFrame) -> DataFrame:
        joined = lines.join(F.broadcast(chosen), ["file", "block"]).select("file", "block", "inside", "value")
        return joined.mapInArrow(_joined_lines, _PIECES).where("block > 0 OR n > 0 OR NOT starts")

    # Only a block that begins or ends inside quotes has a piece of a record.  Without any, this part reads nothing.
    crossing = pieces(opened.where("inside OR left_open")).where("NOT (starts AND ends)")
    order = Window.partitionBy("file").orderBy("block", "n")
    joined = crossing.withColumn("record", F.sum(F.col("starts").cast("int")).over(order)).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "n", "text"))).alias("parts"), F.bool_or("ends").alias("whole")).select(
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"), "whole")
    return pieces(opened).where("starts AND ends").select("text", F.lit(True).alias("whole")).unionByName(joined)


def parsed(text: Column, whole: Column, schema: T.StructType) -> list[Column]:
    """A record's fields with the types of ``schema``, and :data:`RECORD`: its text if they do not fit, else NULL."""
    marked = T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])
    fields = F.from_csv(F.regexp_replace(text, r"\r$", ""), marked.toDDL(), FIELD_FORMAT | {"columnNameOfCorruptRecord": RECORD})
    return [fields[f].alias(f) for f in schema.names] + [F.coalesce(fields[RECORD], F.when(~whole, text)).alias(RECORD)]
