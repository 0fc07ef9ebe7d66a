import os
import random
from collections import Counter

import pytest

from larder.llm import repeats

SCHEMA = "doc_id long, text string, kept string, gram int"


def brute_force(texts, least):
    """What is left of each text, from a count of all strings of ``least`` bytes."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if seen[t[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(g and not before for g, before in zip(gone, b"\0" + gone))))
    return out


def found(spark, texts, **options):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {r.doc_id: r for r in repeats.without_repeats(df, **options).collect()}
    for i, t in enumerate(texts):
        assert rows[i].n_bytes == len((t or "").encode()) == len(rows[i].kept) + sum(s.end - s.start for s in rows[i].spans)
    return [(bytes(rows[i].kept), len(rows[i].spans)) for i in range(len(texts))]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é日"])
def test_equals_all_strings_counted(spark, alphabet):
    rng = random.Random(4)

    def noise(n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    passages = [noise(n) for n in (39, 40, 41, 60, 90, 300)]
    texts = ["".join(noise(rng.randrange(30)) + rng.choice(passages)[rng.randrange(8):] for _ in range(rng.randrange(6))) for _ in range(60)]
    # Made-up odd texts: none, short, one letter, periods of several lengths, and copies.
    texts += [None, "", "a" * 39, "a" * 40, "b" * 41, "c" * 300, "xyz" * 50, "0123456789" * 9, texts[5], passages[5] * 2]
    assert found(spark, texts, least=40, gram=8) == brute_force(texts, 40)


def test_long_texts_and_texts_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_PLACE_BITS", 10)
    monkeypatch.setattr(repeats, "_PLACES", repeats.np.uint64((1 << 10) - 1))
    rng = random.Random(5)
    long = "".join(rng.choice("abcdef ") for _ in range(30_000))
    texts = [long, "start " + long[400:9_000] + "." + long[9_001:20_000], long[25_000:25_401] + "#", long[10:409]]
    # Workers take the module as it is, so the first pass runs here.
    runs = [list(repeats.first_digits(t.encode(), 400, 64)) for t in texts]
    for t, of_text in zip(texts, runs):
        assert [s for _, _, a, b in of_text for s in range(a, b + 1)] == list(range(len(t) - 399))
        assert all(a <= place <= a + 336 and b <= place <= b + 336 for _, place, a, b in of_text)
    assert found(spark, texts) == brute_force(texts, 400)


def test_rows_that_share_an_id(spark):
    rows = [(1, "ab" * 300, "", 1), (1, "other " * 3, "", 1), (None, "q" * 399, "", 1), (None, "q" * 399, "", 1), (None, None, "", 1)]
    got = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in got) == [(0, 0, 0), (0, 399, 399), (0, 399, 399), (1, 18, 18), (1, 600, 0)]
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_all_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    want = dict(zip(texts, brute_force(texts.values(), 400)))
    import hashlib
    for r in repeats.document_repeats(spark, tables).collect():
        kept, spans = want.pop(r.doc_id)
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (r.n_bytes - len(kept), spans, hashlib.sha256(kept).hexdigest())
    assert not want
