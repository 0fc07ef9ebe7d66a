"""How far the sources of each language differ in their words.

Every source of a language is a distribution over that language's terms.  Two sources
are compared by their counts of each term, and since many terms have the same pair of
counts, it is enough to know how many terms have each pair: their joint table.  All
joint tables of a language come from one matrix.  Its rows are terms, its columns are
(source, count) with a one where the term has that count in that source; multiplied by
its own transpose, it holds the number of terms for every two columns.  The product is
taken in blocks of terms that each fit a task, exactly, and the blocks' tables add up.

Tables are then priced: each pair of counts costs what the two shares of a term that they
stand for differ, squared and divided by their sum.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read, settled, sized
from larder.operators.ranking import top_k_per_group

# Documents of a language that a term must be in.
LEAST_DOCUMENTS = 10
# Shares are counted in parts of a billion.
WHOLE = 1_000_000_000
# Terms that tell a source from its language, at most.
TELLING_TERMS = 10
# Terms that a task counts before it passes them on.
HELD_TERMS = 500_000
# Columns of a matrix that is multiplied at once, and counts in a block of terms.
COLUMNS = 2_048
BLOCK_COUNTS = 1 << 18

# Words of lower-case text as UTF-8: letters from a to z, and all that is not ASCII.
_TERM = re.compile(rb"[a-z\x80-\xff]+")


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term, and the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, holding = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in occurrences.items():
                held = holding[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array([*terms], pa.binary()).cast(pa.string()), pa.array([*terms.values()], pa.int64()),
                    pa.array([held[t] for t in terms], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            holding.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                terms = _TERM.findall(text.lower())  # of bytes, this only changes A to Z
                occurrences[lang, source].update(terms)
                holding[lang, source].update(set(terms))
            if sum(map(len, occurrences.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    rows = docs.select("lang", "source", F.col("text").cast("binary"))
    found = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def joint_counts(sources: list[np.ndarray], counts: list[np.ndarray], of_lang: int) -> tuple[np.ndarray, ...]:
    """How many of the terms have each pair of counts in each pair of sources.

    Each term has the numbers of the ``of_lang`` sources that use it, and its counts there; in the
    others its count is 0.  Returns arrays ``one, n_one, other, n_other, terms`` with ``one < other``.
    """
    table = np.zeros((len(counts), of_lang), np.int64)
    table[np.repeat(np.arange(len(counts)), [len(c) for c in counts]), np.concatenate(sources)] = np.concatenate(counts)
    table = table[table.sum(axis=1).argsort(kind="stable")]  # rare terms share their counts
    columns, own = np.unique(table + np.arange(of_lang) * (table.max() + 1), return_inverse=True)
    own = own.reshape(table.shape)
    source_of, count_of = np.divmod(columns, table.max() + 1)
    pairs, sums = [], []
    step = max(1, COLUMNS // of_lang)
    for at in range(0, len(own), step):
        used, place = np.unique(own[at:at + step], return_inverse=True)
        place = place.reshape(-1, of_lang)
        for left in range(0, len(used), COLUMNS):
            one = _indicators(place, left, len(used))
            for right in range(left, len(used), COLUMNS):
                product = one.T @ (one if right == left else _indicators(place, right, len(used)))
                i, j = np.nonzero(product)
                n = product[i, j].astype(np.int64)
                i, j = used[left + i], used[right + j]
                new = source_of[i] < source_of[j]
                pairs.append(i[new] * len(columns) + j[new])
                sums.append(n[new])
    pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
    terms = np.bincount(place, np.concatenate(sums), len(pairs)).astype(np.int64)
    i, j = np.divmod(pairs, len(columns))
    return source_of[i], count_of[i], source_of[j], count_of[j], terms


def _indicators(place: np.ndarray, first: int, columns: int) -> np.ndarray:
    """A row for each term with ones in those of its columns that lie in one block from ``first``."""
    out = np.zeros((len(place), min(COLUMNS, columns - first)), np.float32)
    rows, sources = np.nonzero((place >= first) & (place < first + COLUMNS))
    out[rows, place[rows, sources] - first] = 1
    return out


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of ``total`` occurrences, in parts of :data:`WHOLE`, and one more."""
    return F.expr(f"1 + (cast({WHOLE} AS DECIMAL(18, 0)) * cast({count} + 2 AS DECIMAL(19, 0))) DIV ({total} + 2 * {terms})")


def gap(p: str, q: str) -> Column:
    """What two shares differ, squared, over their sum; rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, telling: int = TELLING_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from others, and by which terms.

    Part ``pair`` has each other source of the language and the sum of all terms' gaps
    (0 if no term is kept); part ``term`` the ``telling`` terms that the source uses more than
    its language does, by their gap.  Both are ranked by falling value, ties in order of ``item``.

    Terms are words of ASCII letters, in lower case, and other characters outside ASCII; those
    in fewer than ``least_documents`` documents of a language count nowhere.  NULL text, ``lang``
    and ``source`` are read as ''; repeated rows count as often as they occur; an empty table
    gives no rows, and other columns are ignored.  Sources of one language are listed in
    every task, as the result pairs them all.
    """
    spark = documents.sparkSession
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    of_lang = Counter(lang for lang, _ in names)
    first = {lang: i for i, (lang, _) in reversed([*enumerate(names)])}
    numbered = sized(spark.createDataFrame(
        [(lang, source, i - first[lang], of_lang[lang]) for i, (lang, source) in enumerate(names)],
        "lang string, source string, number int, sources int"))

    kept = settled(term_counts(docs).join(numbered, ["lang", "source"]).groupBy("lang", "term", "sources").agg(
        F.collect_list(F.struct("number", "n")).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= least_documents).select("lang", "term", "sources", "n", "counts"))
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    totals = used.groupBy("lang", "number").agg(F.sum("n").alias("total"))
    groups = settled(numbered.join(langs, "lang", "left").join(totals, ["lang", "number"], "left").fillna(0))
    small = sized(groups)

    blocks = kept.join(sized(groups.select("lang", "terms").distinct()), "lang").withColumn("block", F.pmod(
        F.xxhash64("term"), F.expr(f"1 + terms * sources DIV {BLOCK_COUNTS}")))

    def tables(frame: pd.DataFrame) -> pd.DataFrame:
        found = joint_counts([*frame["numbers"]], [*frame["counts"]], int(frame["sources"].iloc[0]))
        out = pd.DataFrame(dict(zip(("one", "n_one", "other", "n_other", "n"), found, strict=True)))
        return out.assign(lang=frame["lang"].iloc[0])

    joint = blocks.select("lang", "block", "sources", F.col("counts.number").alias("numbers"), F.col("counts.n").alias("counts")).groupBy(
        "lang", "block").applyInPandas(tables, "lang string, one int, n_one long, other int, n_other long, n long")
    for side in ("one", "other"):
        priced = small.select("lang", F.col("number").alias(side), F.col("total").alias(f"total_{side}"), F.col("terms").alias(f"terms_{side}"))
        joint = joint.join(priced, ["lang", side]).withColumn(f"p_{side}", share(f"n_{side}", f"total_{side}", f"terms_{side}"))
    values = joint.groupBy("lang", "one", "other").agg(F.sum(F.col("n") * gap("p_one", "p_other")).alias("value"))
    both = values.unionByName(values.select("lang", F.col("one").alias("other"), F.col("other").alias("one"), "value"))
    others = small.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = groups.select("lang", "source", F.col("number").alias("one")).join(others, "lang").where("one != other").join(
        both, ["lang", "one", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    order = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    shares = used.join(small, ["lang", "number"]).withColumns(
        {"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")}).where("p > q")
    telling_terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
    return ranked.unionByName(top_k_per_group(telling_terms, ["lang", "source"], order, telling, spread_by="item"))


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Differences between the sources of all documents, per language."""
    return source_divergence(read(spark, tables, "documents"))
