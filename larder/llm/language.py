"""The language of a text, by character language models.

Each language has an interpolated Kneser-Ney model of letters and word
boundaries, learned from a bounded sample of labelled documents.  All models
share sorted arrays of n-gram hashes, one per order, beside one column of log
probabilities per language, so a single binary search scores a letter for every
language at once.  A text belongs to the language of lowest cross-entropy per
symbol, and is rejected where that lies well above all that the language's own
held-back samples reached.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read

ORDER = 5
# Characters of labelled text that a language's model is learned from, about.
SAMPLE_CHARS = 600_000
UNDETERMINED = "und"

DISCOUNT = 0.75
# Symbols that an unseen one could be: what is left to chance is spread over these.
ALPHABET = 1_000
# Every fifth sampled text is held back to calibrate rejection.
HELD_BACK = 5
# How far above its held-back texts' highest cross-entropy a language still accepts:
# texts that mix languages or quote codes pass, other languages and noise do not.
TOLERANCE = 1.5
# Short texts stray further, by this share over the square root of their length.
SHORT_STRAY = 2.0
CHUNK = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = ("grams", "contexts", "suffixes", "logs", "context_keys", "context_logs")


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def symbols(text: str | None) -> np.ndarray:
    """Code points of the lower-case letters, each run of anything else as one 0; empty without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    if not points.any():
        return points[:0]
    points = np.r_[np.uint32(0), points, np.uint32(0)]
    return points[1:][(points[1:] != 0) | (points[:-1] != 0)]


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """``hashes[k][i]`` identifies the ``k`` symbols up to ``i``, for ``i >= ORDER - 1``."""
    single = codes.astype(np.uint64) + np.uint64(1)
    out, factor = [np.zeros(len(codes), np.uint64), single], np.uint64(1)
    for k in range(2, ORDER + 1):
        factor = factor * _FACTOR
        longer = out[-1].copy()
        longer[k - 1:] += factor * single[:len(codes) - k + 1]
        out.append(longer)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are really there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class Order(NamedTuple):
    """One language's n-grams of one order: sorted hashes and natural logarithms."""

    grams: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    logs: np.ndarray
    context_keys: np.ndarray
    context_logs: np.ndarray


def learn(texts: list[np.ndarray]) -> list[Order]:
    """Interpolated Kneser-Ney orders 1 to ``ORDER`` of the given symbol sequences."""
    lead = np.zeros(ORDER - 1, np.uint32)
    stream = np.concatenate([part for text in texts for part in (lead, text)])
    starts = np.cumsum([0, *(len(text) + ORDER - 1 for text in texts)])[:-1]
    real = np.ones(len(stream), bool)
    real[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = False
    hashes, ends = _hashes(stream), np.flatnonzero(real)
    counted = []
    for k in range(ORDER, 0, -1):
        # Below the highest order a gram counts once for each symbol seen before it.
        grams, first, counts = np.unique(hashes[k][ends], return_index=True, return_counts=True)
        ends = ends[first]
        counted.append((k, grams, ends, counts))
    orders: list[Order] = []
    for k, grams, at, counts in reversed(counted):
        contexts, suffixes = hashes[k - 1][at - 1], hashes[k - 1][at]
        keys, which, kinds = np.unique(contexts, return_inverse=True, return_counts=True)
        totals = np.bincount(which, counts)
        spare = DISCOUNT * kinds / totals
        lower = np.exp(orders[-1].logs[_find(orders[-1].grams, suffixes)[0]]) if orders else 1 / ALPHABET
        chance = (counts - DISCOUNT) / totals[which] + spare[which] * lower
        orders.append(Order(grams, contexts, suffixes, np.log(chance), keys, np.log(spare)))
    return orders


@dataclass
class Models:
    """The models of several languages side by side."""

    languages: list[str]
    limits: np.ndarray
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    context_keys: list[np.ndarray]
    context_logs: list[np.ndarray]

    @classmethod
    def of(cls, learned: dict[str, list[Order]], limits: list[float]) -> Models:
        out = cls([*learned], np.array(limits), [], [], [], [])
        lower = np.full((1, len(learned)), -np.log(ALPHABET))
        for orders in zip(*learned.values(), strict=True):
            keys = np.unique(np.concatenate([o.context_keys for o in orders]))
            spare = np.zeros((len(keys), len(learned)))
            for i, o in enumerate(orders):
                spare[_find(keys, o.context_keys)[0], i] = o.context_logs
            grams, first = np.unique(np.concatenate([o.grams for o in orders]), return_index=True)
            contexts, suffixes = (np.concatenate([o[i] for o in orders])[first] for i in (1, 2))
            below = lower[_find(out.grams[-1], suffixes)[0]] if out.grams else lower
            logs = below + spare[_find(keys, contexts)[0]]
            for i, o in enumerate(orders):
                logs[_find(grams, o.grams)[0], i] = o.logs
            out.grams.append(grams)
            out.logs.append(logs.astype(np.float32))
            out.context_keys.append(keys)
            out.context_logs.append(spare.astype(np.float32))
            lower = logs
        return out

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Nats per symbol under each language's model."""
        total = np.zeros(len(self.languages))
        padded = np.r_[np.zeros(ORDER - 1, np.uint32), codes]
        for start in range(0, len(codes), CHUNK):
            hashes = _hashes(padded[start:start + CHUNK + ORDER - 1])
            at = np.arange(ORDER - 1, len(hashes[1]))
            for k in range(ORDER, 0, -1):
                place, there = _find(self.grams[k - 1], hashes[k][at])
                total += self.logs[k - 1][place[there]].sum(axis=0, dtype=np.float64)
                at = at[~there]
                if not len(at):
                    break
                # What no language has seen backs off to the next shorter context.
                place, there = _find(self.context_keys[k - 1], hashes[k - 1][at - 1])
                total += self.context_logs[k - 1][place[there]].sum(axis=0, dtype=np.float64)
            total -= len(at) * np.log(ALPHABET)
        return -total / max(1, len(codes))

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, share of its probability among all languages, whether accepted)``."""
        codes = symbols(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0, False
        entropy = self.cross_entropy(codes)
        best = int(entropy.argmin())
        share = 1 / np.exp((entropy[best] - entropy) * len(codes)).sum()
        limit = self.limits[best] * (1 + SHORT_STRAY / len(codes) ** 0.5)
        return self.languages[best], float(share), bool(entropy[best] <= limit)


def _learn_language(frame: pd.DataFrame) -> pd.DataFrame:
    texts = [codes for codes in map(symbols, sorted(frame["text"])) if len(codes)]
    used = [t for i, t in enumerate(texts) if i % HELD_BACK or len(texts) < HELD_BACK]
    if not used:
        return pd.DataFrame(columns=["lang", "order", "limit", *_COLUMNS])
    lang, orders = frame["lang"].iloc[0], learn(used)
    own = Models.of({lang: orders}, [np.inf])
    held_back = [] if len(texts) < HELD_BACK else texts[::HELD_BACK]
    limit = TOLERANCE * max((own.cross_entropy(t)[0] for t in held_back), default=np.inf)
    return pd.DataFrame([(lang, k, limit, *(a.tobytes() for a in order)) for k, order in enumerate(orders, 1)],
                        columns=["lang", "order", "limit", *_COLUMNS])


def language_models(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> Models:
    """Models learned from ``labelled (doc_id, text, lang)``.

    Each language's documents are sampled by a hash of ``doc_id`` to about
    ``sample_chars`` characters; longer texts than that are not learned from.
    Rows without text or language are skipped.
    """
    usable = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text") <= sample_chars))
    totals = usable.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    shares = F.broadcast(totals.select("lang", (sample_chars / F.greatest("chars", F.lit(1))).alias("share")))
    sample = usable.join(shares, "lang").where(
        F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    schema = "lang string, order int, limit double, " + ", ".join(f"{c} binary" for c in _COLUMNS)
    rows = sample.select("lang", "text").groupBy("lang").applyInPandas(_learn_language, schema).collect()
    learned: dict[str, list[Order]] = {}
    limits: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["order"])):
        arrays = [np.frombuffer(row[c], np.float64 if "logs" in c else np.uint64) for c in _COLUMNS]
        learned.setdefault(row["lang"], []).append(Order(*arrays))
        limits[row["lang"]] = row["limit"]
    return Models.of(learned, [*limits.values()])


def language(models: Models, spark: SparkSession, text: str = "text") -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text column.

    NULL and texts without letters are undetermined, score 0, and not accepted.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang", "score", "accepted"])

    return judge(text)


def held_out() -> Column:
    """Whether a document is kept out of all learning: a third of them, by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages its labels name."""
    models = language_models(docs.where(~held_out()))
    return docs.where(language(models, docs.sparkSession)["accepted"])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read(spark, tables, "documents")
    found = language(language_models(docs.where(~held_out())), spark)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
