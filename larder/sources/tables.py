"""Reading the raw tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads check the file's columns against the declared schema and return the
columns in declared order; a missing column or a wrong type is an error
rather than a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas


class SchemaMismatch(ValueError):
    """The stored columns do not match the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    # A timestamp stored without time zone is accepted as a UTC timestamp.
    return isinstance(declared, T.TimestampType) and isinstance(actual, T.TimestampNTZType)


def conform(df: DataFrame, schema: T.StructType, *, allow_extra: bool = False) -> DataFrame:
    """Check ``df`` against ``schema`` and select its columns in declared order.

    Raises :class:`SchemaMismatch` listing missing columns and type conflicts.
    Extra columns are an error unless ``allow_extra``; they are dropped then.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    conflicts = [
        f"{f.name}: {actual[f.name].simpleString()} is not {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name in actual and not _compatible(actual[f.name], f.dataType)
    ]
    extra = [] if allow_extra else [n for n in actual if n not in {f.name for f in schema.fields}]
    if missing or conflicts or extra:
        raise SchemaMismatch(
            f"missing={missing} conflicts={conflicts} unexpected={extra}"
        )
    return df.select(*[_as(f, actual[f.name]) for f in schema.fields])


def _as(field: T.StructField, actual: T.DataType) -> Column:
    """A column as the declared type; a timestamp without time zone counts as UTC."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        column = F.concat(column.cast("string"), F.lit("Z"))
    return column.cast(field.dataType).alias(field.name)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` cast to ``schema``, for writing.

    Missing and unexpected columns raise :class:`SchemaMismatch`; a value that its
    column's type cannot hold fails the write, whatever the session's ANSI setting.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name for f in schema.fields}
    if actual.keys() != declared:
        raise SchemaMismatch(f"missing={sorted(declared - actual.keys())} unexpected={sorted(actual.keys() - declared)}")

    def held(field: T.StructField) -> Column:
        if _compatible(actual[field.name], field.dataType):
            return _as(field, actual[field.name])
        value = F.col(field.name).try_cast(field.dataType)
        lost = value.isNull() & F.col(field.name).isNotNull()
        message = F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), F.col(field.name).cast("string"))
        return F.when(lost, F.raise_error(message)).otherwise(value).alias(field.name)

    return df.select(*map(held, schema.fields))


# What a column reads as in files that lack it: values that no table holds.
_ABSENT = {
    T.LongType: "-9223372036854775807L",
    T.DoubleType: "-1.7976931348623157E308D",
    T.StringType: "'\\u0000column missing in this file\\u0000'",
    T.DateType: "DATE'-290000-01-01'",
    T.TimestampType: "TIMESTAMP'-290000-01-01 00:00:00Z'",
}


def marked(schema: T.StructType) -> T.StructType:
    """``schema`` for a reader whose rows :func:`complete` will check."""
    return T.StructType([T.StructField(f.name, f.dataType, True, {
        key: _ABSENT[type(f.dataType)] for key in ("CURRENT_DEFAULT", "EXISTS_DEFAULT")}) for f in schema.fields])


def complete(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df``, read with :func:`marked`, failing on rows from a file that lacks a column.

    Spark fills such columns with NULL by default, which looks like data.  The
    check runs where the rows are read and needs no pass over the files of its own.
    """
    return df.select(*[
        F.when(F.col(f.name) == F.expr(_ABSENT[type(f.dataType)]), F.raise_error(F.lit(f"a file lacks column {f.name}")))
        .otherwise(F.col(f.name)).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but every file must have every column.

    For jobs that take a table over as a whole; the check stands in the way of
    filters that the scan could apply.
    """
    declared = schemas.RAW[name]
    read_table(spark, root, name)
    return complete(spark.read.schema(marked(declared)).parquet(table_path(root, name)), declared)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table under ``root`` and check it against its declared schema."""
    declared = schema if schema is not None else schemas.RAW[name]
    return conform(spark.read.parquet(table_path(root, name)), declared)


def read_query(spark: SparkSession, sql: str, args: dict | None = None,
               **frames: DataFrame) -> DataFrame:
    """Use a SQL query as a pipeline input.

    DataFrames are passed by name and referenced as ``{name}`` in the query,
    so no session-wide view is registered; ``args`` binds ``:name`` parameters.
    """
    return spark.sql(sql, args=args, **frames)
