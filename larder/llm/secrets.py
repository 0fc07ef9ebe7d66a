"""Secrets in texts: known forms by pattern, unknown ones by how new they are.

A string near a word such as ``key`` or ``password`` may be a secret or just an
identifier.  Identifiers repeat what stands around them and in other files, so
they add little to a compressed text; a random key adds nearly every byte.  Each
such string is therefore compressed after its surroundings, with the corpus's own
most frequent identifier words as a zstandard dictionary, and is reported if its
marginal size stays close to that of a random string of its length and alphabet.
"""

from __future__ import annotations

import re
from functools import lru_cache
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.spans import listing
from larder.llm.tables import read, settled

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED = 6

# Words that make a string beside them sensitive, besides those above.
CONTEXT_WORDS = ("auth", "bearer", "cookie", "credential", "key", "passphrase", "private", "pwd", "session", "signature")
_CONTEXT = re.compile("|".join((*ASSIGN_WORDS, *CONTEXT_WORDS)), re.IGNORECASE | re.ASCII)
_NAME_REST = re.compile("[A-Za-z0-9_-]*+")
# A whole string of 16 characters or more; "=" only pads its end, elsewhere it parts name and value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+={0,2}|(?:[A-Za-z0-9+/_-]{14}==|[A-Za-z0-9+/_-]{15}=)(?![A-Za-z0-9+/_=-]))")
# Characters after a sensitive word in which strings are looked at, and characters of their surroundings.
REACH, SURROUNDINGS = 48, 160
KINDS = ("assign", "access", "hex", "novel")

# Words of the identifier dictionary, the most frequent ones beside candidates.
DICTIONARY_WORDS = 4_000
LEVEL = 3
# Least size of a candidate, compressed, against that of a random string.
NOVELTY = 0.8
# Alphabets of random strings; a string's own is the first that has all its characters.
ALPHABETS = [digits, "0123456789abcdef", "0123456789ABCDEF", ascii_lowercase, ascii_uppercase, ascii_lowercase + digits,
             ascii_uppercase + digits, ascii_letters, ascii_letters + digits, ascii_letters + digits + "+/_-="]

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_CANDIDATES = "array<struct<start:int,end:int,value:string,around:string>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known forms, in order."""
    lower = text.lower()
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str]]:
    """``(start, end, value, surroundings)`` of strings near sensitive words, outside known spans."""
    lower = text.lower()
    if not any(word in lower for word in (*ASSIGN_WORDS, *CONTEXT_WORDS)):
        return []
    found: dict[int, tuple[int, int, str, str]] = {}
    first = 0
    for word in _CONTEXT.finditer(text):
        if word.start() < first:  # in the same name as the word before it
            continue
        first = _NAME_REST.match(text, word.end()).end()
        for m in CANDIDATE.finditer(text, first, first + REACH):
            if m.end() == first + REACH:  # cut off: take the rest of the string
                m = CANDIDATE.match(text, m.start())
            if m and m.start() not in found:
                start, end = m.span()
                around = text[max(0, start - SURROUNDINGS):start] + "\n" + text[end:end + SURROUNDINGS]
                found[start] = (start, end, text[start:end], around)
    if not found:
        return []
    reach = last = 0
    out = []
    for start, end, *rest in sorted(found.values()):
        while last < len(known) and known[last][0] < end:
            reach = max(reach, known[last][2])
            last += 1
        if start >= reach:
            out.append((start, end, *rest))
    return out


@lru_cache(maxsize=1_000)
def noise(alphabet: str, length: int) -> bytes:
    """A random string, the same each time."""
    return "".join(Random(length).choices(alphabet, k=length)).encode()


def novelty(value: str, around: str, compressor: zstandard.ZstdCompressor) -> float:
    """Bytes that ``value`` adds to its compressed surroundings, for each that a random string would add."""
    alphabet = next(a for a in ALPHABETS if not set(value) - set(a))
    before, own = around.encode(), value.encode()
    alone = len(compressor.compress(before))
    return (len(compressor.compress(before + own)) - alone) / (len(compressor.compress(before + noise(alphabet, len(own)))) - alone)


def identifier_dictionary(found: DataFrame, words: int = DICTIONARY_WORDS) -> bytes:
    """The words that stand beside candidates most often in the whole corpus, most frequent last."""
    counted = found.select(F.explode("candidates").alias("c")).select(F.explode(F.array_distinct(
        F.regexp_extract_all("c.around", F.lit("[A-Za-z]{3,}"), F.lit(0)))).alias("word")).groupBy("word").count()
    top = counted.orderBy(F.desc("count"), "word").limit(words).collect()
    return " ".join(r["word"] for r in reversed(top)).encode()


def secrets(docs: DataFrame, least_novelty: float = NOVELTY) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text)``.

    Spans give ``start``, ``kind`` (an index into ``KINDS``) and ``end`` in code
    points, in order.  Spans of different known forms may overlap, novel strings
    lie outside them.  NULL counts as empty text; other columns are ignored.
    """
    @F.pandas_udf(f"spans {_SPANS}, candidates {_CANDIDATES}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        known = [known_spans(t or "") for t in texts]
        return pd.DataFrame({"spans": known, "candidates": [
            candidates(t or "", k) for t, k in zip(texts, known, strict=True)]})

    found = settled(docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*"))
    words = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(found))

    @F.pandas_udf(_SPANS)
    def novel(rows: pd.Series) -> pd.Series:
        dictionary = zstandard.ZstdCompressionDict(words.value, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
        return pd.Series([[(c["start"], KINDS.index("novel"), c["end"]) for c in row
                           if novelty(c["value"], c["around"], compressor) >= least_novelty] for row in rows], dtype=object)

    return found.select("doc_id", F.array_sort(F.concat("spans", novel("candidates"))).alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the list of places."""
    found = secrets(read(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != KINDS.index("novel"))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listing(known, KINDS), 256).alias("base_sha256"),
                        listing(F.col("spans"), KINDS).alias("spans"))
