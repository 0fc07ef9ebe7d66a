"""From raw documents to training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and the
folder of the input tables.  All but the last return documents with the same
columns; the last returns their places in training sequences.  NULL and empty texts stay
until the language stage, which cannot name their language; of repeated rows one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, language, packing, private, simhash
from larder.llm.tables import read
from larder.session import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the labels name."""
    return language.in_known_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a notable share of benchmark passages, and without the passages of the others."""
    return measured(decontaminate.without_contaminated(docs, read(spark, tables, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return measured(private.masked(docs).select(docs.columns))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result.

    Each stage's result is stored as ``<target>/<stage>`` before the next one reads
    it, so a lost executor never costs more than one stage.  The default target is
    a new folder under the session's checkpoint folder.
    """
    target = target or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
