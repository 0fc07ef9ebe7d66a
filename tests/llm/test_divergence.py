import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def brute_force(rows, least):
    """Every value straight from its definition, term by term."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(groups.values(), Counter())

        def p(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        def f(a, b):
            return (a - b)**2 // (a + b)

        for s, c in groups.items():
            pairs = [(s2, sum(f(p(c, t), p(c2, t)) for t in kept)) for s2, c2 in groups.items() if s2 != s]
            terms = [(t, f(p(c, t), p(whole, t))) for t in kept if c[t] and p(c, t) > p(whole, t)]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                for rank, (item, value) in enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = [tuple(r) for r in divergence.source_divergence(docs, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("columns, counts", [(2_048, 1 << 18), (3, 8)])
def test_equals_the_definition(spark, monkeypatch, columns, counts):
    monkeypatch.setattr(divergence, "COLUMNS", columns)
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", counts)
    monkeypatch.setattr(divergence, "HELD_TERMS", counts)
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("to", "Élan", "élan", "SO", "日本", "\U0001f600") for b in "abcde"]
    rows = [(" ".join(rng.choice(words, 12 + 30 * (i % 3), p=np.arange(1, 31) / 465)) + ", 12", "en" if i % 5 else "de", f"s{i % 4}")
            for i in range(60)]
    # Made-up odd rows: no text, no letters, no language or source, repeats, and a language without common terms.
    rows += [(None, "en", "s9"), ("1 2 _", "en", None), ("toa toa", None, None), ("", "", "b"), ("rare", "fr", "a"), ("", "fr", "b")] + rows[:3]
    want = brute_force(rows, 5)
    assert {r[:2] for r in want} >= {("en", "s9"), ("en", ""), ("fr", "a")}
    assert found(spark, rows, least_documents=5) == want


def test_nothing_to_compare(spark):
    assert found(spark, []) == set()
    assert found(spark, [(None, None, None)]) == set()
    assert found(spark, [("a", "en", "x"), ("b", "en", "y")]) == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}


def test_long_text(spark):
    rows = [("word " * 300_000 + "other", "en", "a"), ("word other", "en", "b")]
    assert found(spark, rows, least_documents=2) == brute_force(rows, 2)
