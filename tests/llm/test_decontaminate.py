import random

from larder.llm import decontaminate
from larder.llm.decontaminate import ItemAutomaton

DOCS = "doc_id long, text string, clean string"


def brute_force(text, items, window):
    hit, found = set(), set()
    for item, passage in items:
        size = min(window, len(passage))
        for start in range(len(passage) - size + 1 if size else 0):
            for at in range(len(text) - size + 1):
                if text[at:at + size] == passage[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return hit, found


def test_automaton_matches_brute_force():
    rng = random.Random(3)
    letters = [b"a", b"b", b"c"]
    for _ in range(400):
        items = [(str(i), rng.choices(letters, k=rng.randint(0, 9))) for i in range(4)]
        text = rng.choices([*letters, b"z"], weights=[5, 5, 3, 1], k=rng.randint(0, 40))
        window = rng.randint(2, 6)
        ranges, found = ItemAutomaton(items, window).find(text)
        hit, expected = brute_force(text, items, window)
        assert {i for a, b in ranges for i in range(a, b)} == hit
        assert sum(b - a for a, b in ranges) == len(hit)
        assert found == expected


def test_documents(spark):
    passage = " ".join(f"Word{i}" for i in range(15))
    items = spark.createDataFrame(
        [(10, passage), (9, passage), (9, passage), (3, "tiny item"), (4, None), (5, "..."), (None, "no id here")],
        "item_id long, text string")
    rows = [(1, "Before. " + passage.upper().replace(" ", "--") + " After.", "x"), (2, None, "x"), (3, "", "x"),
            (4, "a Tiny, ITEM", "x"), (5, "word " * 100 + "tiny item", "x"), (6, "no id here", "x"),
            (7, " ".join(passage.split()[:12]), "x"), (1, "été word0", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.clean, r.contaminated)
           for r in decontaminate.contamination(docs, items).collect()}
    assert got == {
        (1, 17, 15, ("10", "9"), "Before.  After.", True), (2, 0, 0, (), None, False), (3, 0, 0, (), "", False),
        (4, 3, 2, ("3",), "a ", True), (5, 102, 2, ("3",), "word " * 100, False),
        (6, 3, 3, (), "", True), (7, 12, 0, (), rows[6][1], False), (1, 2, 0, (), "été word0", False)}
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 7]
    # Passages are gone from what stays, and all else is as it was.
    assert {r.n_hit for r in decontaminate.contamination(kept, items).collect()} == {0}
    before = {(r.doc_id, r.clean) for r in decontaminate.contamination(docs, items).collect()}
    assert {(r.doc_id, r.text) for r in kept.collect()} <= before


def test_long_and_repeated_documents(spark):
    passage = " ".join(f"item{i}" for i in range(20))
    text = "filler words, " * 100_000 + passage + " item0 item1" * 100_000
    docs = spark.createDataFrame([(1, text, "x")] * 2 + [(2, " ".join([passage] * 5_000), "x")], DOCS)
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in decontaminate.contamination(docs, items).collect()]
    assert got == [(1, 400_020, 20, ["7"], False)] * 2 + [(2, 100_000, 100_000, ["7"], True)]
    kept = decontaminate.without_contaminated(docs, items).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, text.replace(passage, "", 1))] * 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.contamination(docs, items).collect()] == [0]
    assert decontaminate.contamination(docs.limit(0), items).collect() == []


def test_large_benchmarks_make_several_automata(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 14, 30, 90])))) for i in range(30)]
    items += [(None, "no id here"), (3, None)]
    rows = []
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _, passage in rng.choices(items[:30], k=rng.randint(0, 3)):
            own = passage.split()
            start = rng.randint(0, len(own))
            text += own[start:start + rng.randint(10, 40)] + rng.choices(vocabulary, k=5)
        rows.append((i, " ".join(text), "x"))
    docs = spark.createDataFrame([*rows, rows[0], (None, None, "x"), (99, "no id here", "x")], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def results():
        return (sorted(map(repr, decontaminate.contamination(docs, benchmark).collect())),
                sorted(map(repr, decontaminate.without_contaminated(docs, benchmark).collect())))

    whole = results()
    monkeypatch.setattr(decontaminate, "MOST_ITEM_WORDS", 300)
    parts = [part for part, _ in decontaminate.item_parts(benchmark)]
    assert len(parts) > 2
    assert results() == whole
    # Items longer than a part are cut, and no window is lost between the pieces.
    monkeypatch.setattr(decontaminate, "MOST_ITEM_WORDS", 50)
    parts = [part for part, _ in decontaminate.item_parts(benchmark)]
    assert max(sum(len(text) for _, text in part) for part in parts) <= 50
    monkeypatch.setattr(decontaminate, "MOST_ITEM_WORDS", 80)
    assert results() == whole
