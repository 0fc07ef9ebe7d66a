import random
import re

from larder.llm import private

SCHEMA = "doc_id long, text string, spans string, terms string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return sorted(found)


def test_places_match_plain_patterns(spark):
    # All values here are made up for the test.
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", ".", "x", "é😀", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 123-456.78", "+1", " ", "-", "7", "\n", "007.1.1.1", "a@b", "00", "+", "_k%@q.r-s.t"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14))), "x", "y") for i in range(400)]
    rows += [(400, None, None, None), (None, "a@b.cd", None, None), (1, "10.1.1.1", None, None), (1, "10.1.1.1", None, None)]
    got = private.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted(repr((r.doc_id, [(s["start"], s["kind"], s["end"]) for s in r.spans if s["kind"] < 4])) for r in got)
    assert found == sorted(repr((i, expected(text))) for i, text, _, _ in rows)


def test_words_that_give_a_value_away_are_masked(spark):
    # The names and addresses are made up for the test.
    rng = random.Random(2)
    filler = ["market", "river", "table", "window", "garden", "copper", "summer", "number", "wrote"]
    rows = [(i, " ".join(rng.choices(filler, k=30)), "", "") for i in range(200)]
    rows += [(200 + i, f"{' '.join(rng.choices(filler, k=9))} Zanthorpe wrote zan@mail.test {rng.choice(filler)}. Zanthorpe!",
              "", "") for i in range(6)]
    rows += [(300 + i, "copied Quillmark text with quill@mail.test inside", "", "") for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = private.masked(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert all(texts[i] == rows[i][1] for i in range(200))
    assert all("[term] wrote" in texts[200 + i] and texts[200 + i].endswith("[term]!") and "zan" not in texts[200 + i].lower()
               for i in range(6)), texts[200]
    assert texts[300] == "copied Quillmark text with [email] inside"
    terms = {s["value"] for r in private.personal_data(docs).collect() for s in r.spans if s["kind"] == 4}
    assert "Zanthorpe" in terms and not terms & set(filler)


def test_words_within_addresses_do_not_cut_them(spark):
    # The names and addresses are made up for the test.
    rng = random.Random(3)
    filler = ["market", "river", "table", "window", "garden", "copper", "summer", "number", "wrote"]
    rows = [(i, " ".join(rng.choices(filler, k=30)), "", "") for i in range(200)]
    cases = {300: ("Zanthorpe", "jo.zanthorpe@mail.test"), 400: ("Quillmark", "jo.doe@quillmark.test"),
             500: ("Brüntal", "brüntal@mail.test"), 600: ("email", "pat@mail.test")}
    for first, (name, address) in cases.items():
        rows += [(first + i, f"{rng.choice(filler)} {rng.choice(filler)} {i} {name} wrote {address} {rng.choice(filler)}", "", "")
                 for i in range(6)]
    texts = {r.doc_id: r.text for r in private.masked(spark.createDataFrame(rows, SCHEMA)).collect()}
    for first in cases:
        for i in range(first, first + 6):
            assert " [term] wrote [email] " in texts[i], texts[i]


def test_masks(spark):
    # All values here are made up for the test.
    rows = [(1, "+49 30 12345678, 4111 1111 1111 1111; 10.0.0.1 or 1.2.3.999 and x@y.zz", "", ""), (2, None, "", ""), (3, "", "", ""),
            (4, "7 10.0.0.1 4111111111111111 +1 (884) 555-3918 4111-1111-1111-1111 12", "", "")]
    got = {r.doc_id: r.text for r in private.masked(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "[phone], [card]; [ip] or 1.2.3.999 and [email]", 2: None, 3: "",
                   4: "7 [ip] [card] [phone] [card] 12"}


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a" * 300_000 + "1" * 300_000 + "@", "", ""), (2, "a@b" + ".c" * 50_000, "", "")], SCHEMA)
    assert [len(r.spans) for r in private.personal_data(docs).orderBy("doc_id").collect()] == [0, 1]
    assert private.personal_data(docs.limit(0)).collect() == []
    assert private.masked(docs.limit(0)).collect() == []
