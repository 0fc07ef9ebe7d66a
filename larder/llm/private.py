"""Personal data in texts: fixed kinds by pattern, and words that give it away.

Addresses, card and phone numbers are found by pattern and checked.  A word can
disclose them too: if a name is seen beside one e-mail address wherever it
occurs, masking the address alone hides nothing.  Following information-theoretic
sanitisation (Sanchez and Batet, "C-sanitized", JASIST 2016), the corpus tells
how much: the pointwise mutual information of word and personal value, as a share
of all the information the value holds.  Words beyond a threshold are masked in
every document that has the value.

Everything is a DataFrame expression.  Splitting a text by a pattern gives what
stands between matches; together with the matches that yields their places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.spans import listing
from larder.llm.tables import read, settled, sized

# Kinds in the order in which spans at one place are listed.  Possessive
# quantifiers and look-behinds only spare hopeless retries on long texts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Numbers that stand against other digits, which the patterns above read as one
# that is too long: solid or grouped as cards and phone numbers are written.
ADJACENT = {
    "adjacent_card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "adjacent_phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9])",
}
TERM = "term"
KINDS = [*PATTERNS, TERM, *ADJACENT]
# What a text must have to match at all, looked for first: most texts have none of it.
_SIGNS = {"email": lambda text: text.contains("@"), "phone": lambda text: text.contains("+"),
          "ip": lambda text: text.rlike("[0-9]"), "card": lambda text: text.rlike("[0-9]")}
# Masking one kind may not cut another short: the most certain and widest go first.
MASK_ORDER = ("email", "adjacent_phone", "phone", "adjacent_card", "card", "ip")
_OCTETS = r"^(?:(?:^|\.)0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){4}$"

# Characters on either side of a value in which words are taken to be about it.
CONTEXT = 80
# Different contexts that must show a word beside a value; copies show nothing new.
SUPPORT = 3
# Share of a value's information that a word may disclose.
DISCLOSURE = 0.8
_WORDS = r"\p{L}[\p{L}\p{N}]{2,}+"
_FIRST_WORD, _LAST_WORD = r"\A[\p{L}\p{N}]++", r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++\z"
# Not at the name of a kind that stands for a masked value.
_UNMASKED = rf"(?!(?<=\[)(?:{'|'.join(PATTERNS)})\])"

_SPAN = "array<struct<start:int,kind:int,end:int,value:string,context:string>>"


def _base(kind: str) -> str:
    """The kind of data that a kind of match is."""
    return kind.removeprefix("adjacent_")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(_OCTETS),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[_base(kind)]


def _matches(docs: DataFrame, kinds: dict[str, str | Column]) -> DataFrame:
    """``docs`` with, for each kind, its matches ``v_`` and the texts ``g_`` around them."""
    text = F.coalesce("text", F.lit(""))

    def found(kind: str, pattern: str | Column) -> dict[str, Column]:
        gaps = F.split(text, pattern, -1)
        values = F.regexp_extract_all(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(0))
        if _base(kind) in _SIGNS:
            possible = _SIGNS[_base(kind)](text)
            gaps = F.when(possible, gaps).otherwise(F.array(text))
            values = F.when(possible, values).otherwise(F.array().cast("array<string>"))
        return {f"g_{kind}": gaps, f"v_{kind}": values}

    return docs.withColumns({name: value for kind, pattern in kinds.items() for name, value in found(kind, pattern).items()})


def _spans(kind: str) -> Column:
    """Places of the matches of one kind, with the text beside them."""
    gaps, values = F.col(f"g_{kind}"), F.col(f"v_{kind}")

    def after(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(gaps, i))
        value = F.get(values, i)
        context = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + F.length(value)).alias("end"), value.alias("value"), context.alias("context"))
        return F.struct((start + F.length(value)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPAN)
    placed = F.aggregate(F.sequence(F.lit(0), F.size(values) - 1),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), after, lambda state: state["spans"])
    return F.when(F.size(values) > 0, placed).otherwise(none)


def _key() -> Column:
    """Identifies a row by its id and text, so that rows with one id stay apart."""
    return F.xxhash64("doc_id", "text").alias("key")


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``(key, doc_id, spans)`` of the valid matches of all patterns in every row.

    Adjacent numbers count only where no other match covers them.
    """
    found = _matches(docs.select(_key(), "doc_id", "text"), PATTERNS | ADJACENT)

    def checked(kind: str) -> Column:
        return F.filter(_spans(kind), lambda s: _valid(kind, s["value"]))

    both = found.select("key", "doc_id", F.concat(*map(checked, PATTERNS)).alias("spans"),
                        F.concat(*map(checked, ADJACENT)).alias("more"))
    uncovered = F.filter("more", lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return both.select("key", "doc_id", F.concat("spans", uncovered).alias("spans"))


def disclosing_terms(docs: DataFrame, spans: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(value, term)``: words that disclose over ``disclosure`` of a value's information.

    With ``n`` documents, ``v`` contexts of the value, ``t`` documents with the
    word and ``b`` contexts with both, that share is ``log(n b / (v t)) / log(n / v)``.
    It only falls with ``t``, so documents that have the word in a context already
    rule out most words; ``t`` itself is counted over all documents for the rest.
    """
    n = F.lit(float(max(2, docs.count())))

    def disclosed(pairs: DataFrame) -> DataFrame:
        share = F.log(n * F.col("b") / (F.col("v") * F.col("t"))) / F.log(n / F.col("v"))
        return pairs.where((F.col("v") < n) & (share > disclosure))

    near = settled(spans.select("key", F.explode("spans").alias("s")).select(
        "key", F.lower("s.value").alias("value"), F.lower("s.context").alias("context")))
    in_contexts = near.select("key", F.explode(F.regexp_extract_all("context", F.lit(_WORDS), F.lit(0))).alias(
        "term")).distinct().groupBy("term").agg(F.count("*").alias("t"))
    contexts = near.select("value", "context").distinct()
    seen = contexts.groupBy("value").agg(F.count("*").alias("v")).where(F.col("v") >= SUPPORT)
    beside = contexts.join(seen, "value").select("value", "v", F.explode(F.array_distinct(
        F.regexp_extract_all("context", F.lit(_WORDS), F.lit(0)))).alias("term"))
    pairs = beside.groupBy("value", "v", "term").agg(F.count("*").alias("b")).where(F.col("b") >= SUPPORT)
    pairs = settled(disclosed(pairs.join(in_contexts, "term")).drop("t"))
    wanted = sized(settled(pairs.select("term").distinct()))
    words = docs.select(F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORDS), F.lit(0)))).alias("term"))
    frequency = words.join(wanted, "term", "left_semi").groupBy("term").agg(F.count("*").alias("t"))
    return disclosed(pairs.join(frequency, "term")).select("value", "term")


def term_patterns(docs: DataFrame, spans: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(key, terms)``: for rows with disclosed values, a pattern of the words that disclose them."""
    terms = disclosing_terms(docs, spans, disclosure)
    values = spans.select("key", F.explode("spans").alias("s")).select("key", F.lower("s.value").alias("value")).distinct()
    return values.join(terms, "value").groupBy("key").agg(F.collect_set("term").alias("terms")).select(
        "key", F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_sort("terms"), "|"),
                        F.lit(r")(?![\p{L}\p{N}])")).alias("terms"))


def personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text)``.

    Spans give ``start``, ``kind`` (an index into ``KINDS``), ``end`` and ``value``
    in code points, in order of place and kind.  NULL counts as empty text.
    Spans of different kinds may overlap.  Other columns are ignored.
    """
    spans = settled(pattern_spans(docs))
    patterns = sized(settled(term_patterns(docs, spans, disclosure)))
    with_terms = docs.select(_key(), "text").join(patterns, "key").dropDuplicates(["key"])
    terms = _matches(with_terms, {TERM: F.col("terms")}).select("key", _spans(TERM).alias("more"))
    return spans.join(sized(settled(terms)), "key", "left").select("doc_id", F.array_sort(
        F.concat("spans", F.coalesce("more", F.array().cast(_SPAN)))).alias("spans"))


def masked(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``.

    Disclosing words go last, since addresses may contain them.  One that only
    reaches into a value goes with the value.
    """
    spans = settled(pattern_spans(docs))
    patterns = sized(settled(term_patterns(docs, spans, disclosure).withColumnRenamed("key", "_key")))
    out = docs.withColumn("_key", _key()).join(patterns.withColumnRenamed("terms", "_terms"), "_key", "left")

    def without(rest: DataFrame, kind: str) -> DataFrame:
        gaps, values = F.col(f"g_{kind}"), F.col(f"v_{kind}")

        def gap(i: Column) -> Column:
            """The text before match ``i`` without the parts of disclosing words that reach into a value."""
            text, before, after = F.get(gaps, i), F.get(values, i - 1), F.get(values, i)
            head, tail = F.regexp_extract(text, _FIRST_WORD, 0), F.regexp_extract(text, _LAST_WORD, 0)
            from_before = F.concat(F.regexp_extract(before, _LAST_WORD, 0), head)
            into_after = F.concat(tail, F.regexp_extract(after, _FIRST_WORD, 0))
            start = F.when((head != "") & _valid(kind, before) & F.rlike(from_before, F.col("_terms")), F.length(head)).otherwise(0)
            end = F.length(text) - F.when(
                (tail != "") & _valid(kind, after) & F.rlike(into_after, F.col("_terms")), F.length(tail)).otherwise(0)
            return F.when(F.col("_terms").isNull(), text).otherwise(F.substring(text, start + 1, end - start))

        parts = F.transform(values, lambda value, i: F.concat(
            gap(i), F.when(_valid(kind, value), f"[{_base(kind)}]").otherwise(value)))
        return _matches(rest, {kind: (PATTERNS | ADJACENT)[kind]}).withColumn("text", F.when(F.size(values) > 0, F.concat(
            F.array_join(parts, ""), gap(F.size(values)))).otherwise(F.col("text")))

    return reduce(without, MASK_ORDER, out).withColumn("text", F.when(F.col("_terms").isNull(), F.col("text")).otherwise(
        F.regexp_replace("text", F.concat(F.lit(_UNMASKED), F.col("_terms")), F.lit(f"[{TERM}]")))).select(docs.columns)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts per kind and the list of places."""
    found = personal_data(read(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listing(fixed, KINDS), 256).alias("base_sha256"),
                        listing(F.col("spans"), KINDS).alias("spans"))
