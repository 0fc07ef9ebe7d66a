"""The main text of web pages, by the template their host fills in.

Pages of one host come from few templates.  What belongs to a template occurs
together: after Arasu and Garcia-Molina ("Extracting Structured Data from Web
Pages", SIGMOD 2003), tokens of a host's pages that occur equally often on every
page form an equivalence class, and classes that are large and on many pages
make the template, nested as their elements are.  Here a token is a place, the
chain of containers around a text.  Texts in other places fill the slot of the
nearest place around them that the template has.

Which slots hold the article shows on all pages of the host together: its text
differs from page to page and is not mostly links.  An element that is marked as
an article speaks for its slot, but its parts are judged in the same way.

Occurrences are compared by a sum of hashes over the pages, so no host's pages
ever meet in one task, however many there are.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read, settled, sized
from larder.llm.urls import host

# Elements that hold other parts of a page; only these make up a place.
CONTAINERS = frozenset("""article aside blockquote body dialog div dl fieldset figure footer form header main menu nav ol
section table td ul""".split())
# Elements that do not interrupt a line of text.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr""".split())
# Elements whose content is never text of the page.
HIDDEN = "script|style|title|template|noscript|textarea|iframe|select|button|svg|object"
ARTICLE = frozenset(("article", "main"))
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
# Words in the names of containers that hold something other than the article.
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion
recommended related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

# Share of a host's pages on which a class must occur to be part of the template.
FREQUENT = 0.5
# Fewest pages on which a place must hold the same text everywhere for it to be the template's.
CONSTANT_PAGES = 5

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*')*+)>|<[!?/a-z][^>]*>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME = re.compile("[a-z]+")


class Place:
    """A chain of containers, known by a number that does not grow with its length.

    ``kind`` is 2 inside a marked article, 0 inside boilerplate, else 1.
    """

    __slots__ = ("above", "key", "kind")

    def __init__(self, above: Place | None = None, tag: str = "", attributes: str = ""):
        self.above, self.key, self.kind = above, 0, 1
        if above:
            names = {w for m in _NAMES.finditer(attributes) for w in _NAME.findall((m[1] or m[2] or m[3] or "").lower())}
            chain = xxhash.xxh3_64_intdigest(f"{above.key} {tag} {' '.join(sorted(names))}")
            self.key = chain - (1 << 64) if chain >> 63 else chain
            self.kind = 2 if tag in ARTICLE else above.kind
            if (not above.kind or tag in BOILERPLATE or not BOILERPLATE_NAMES.isdisjoint(names)
                    or (tag == "header" and above.kind == 1)):
                self.kind = 0


def texts(html: str) -> Iterator[tuple[Place | None, str, bool]]:
    """``(place, text, whether in a link)`` in page order.

    A place without text is where its container opens; no place marks the end of a block.
    """
    open_ = [("", Place())]
    opened, cells = Counter(), [0]  # by tag; open cells of each open table
    yield open_[-1][1], "", False
    at, links = 0, False
    # With a last ">", markup that is never closed is read once, not once for every "<" in it.
    for m in _MARKUP.finditer(html + ">"):
        if m.end() > len(html) and not m[0].startswith("<!--") and ">" not in html[m.start():]:
            break
        if m.start() > at:
            yield open_[-1][1], html[at:m.start()], links
        at = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = not m["close"]
        if tag not in INLINE:
            yield None, " ", False
        if tag not in CONTAINERS:
            continue
        # A new cell ends the one before it in the same table.
        last = tag if m["close"] else "td" if tag == "td" and cells[-1] else None
        while opened[last]:
            closed = open_.pop()[0]
            opened[closed] -= 1
            if closed == "table":
                cells.pop()
            cells[-1] -= closed == "td"
            if closed == last:
                break
        if not m["close"]:
            if tag == "table":
                cells.append(0)
            cells[-1] += tag == "td"
            open_.append((tag, Place(open_[-1][1], tag, m["more"])))
            opened[tag] += 1
            yield open_[-1][1], "", False
    if at < len(html):
        yield open_[-1][1], html[at:], links


def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each host and place of a batch, what its pages have there.

    ``vector`` sums up hashes of how often the place occurs on each page, ``low`` and ``high`` are the
    least and greatest hash of a page's text there; ``chars`` counts characters, ``linked`` those in links.
    """
    columns = ["kind", "pages", "vector", "chars", "linked", "low", "high"]
    for frame in batches:
        total: dict[tuple[str, int], list[int]] = {}
        for page_id, host_, html in zip(frame["page_id"], frame["host"], frame["html"], strict=True):
            counts, content, chars, linked, kinds = Counter(), Counter(), Counter(), Counter(), {}
            for place, text, link in texts(html or ""):
                if not place:
                    continue
                key = place.key
                kinds[key] = place.kind
                if not text:
                    counts[key] += 1
                elif words := " ".join(unescape(text).split()):
                    content[key] = zlib.crc32(words.encode("utf-8", "replace"), content[key])
                    chars[key] += len(words)
                    linked[key] += len(words) * link
            for key, count in counts.items():
                row = total.setdefault((host_, key), [kinds[key], 0, 0, 0, 0, content[key], content[key]])
                row[1] += 1
                row[2] += zlib.crc32(f"{page_id}:{count}".encode())
                row[3] += chars[key]
                row[4] += linked[key]
                row[5], row[6] = min(row[5], content[key]), max(row[6], content[key])
        yield pd.DataFrame([(*key, *row) for key, row in total.items()], columns=["host", "place", *columns])


def templates(pages: DataFrame) -> DataFrame:
    """``(host, places, scores)``: the template of each host in ``pages (page_id, host, html)``.

    The score says how likely a place holds the article: 0 if it is boilerplate, holds mostly links
    or the same text on all pages; one more if its text varies, and two more in a marked article.
    """
    sums = [F.sum(c).alias(c) for c in ("pages", "vector", "chars", "linked")]
    tokens = settled(pages.mapInPandas(
        occurrences, "host string, place long, kind int, pages long, vector long, chars long, linked long, low long, high long"
    ).groupBy("host", "place", "kind").agg(*sums, F.min("low").alias("low"), F.max("high").alias("high")))
    roots = tokens.where("place = 0").select("host", F.col("pages").alias("all"), F.col("vector").alias("everywhere"))
    differs = (F.col("low") != F.col("high")) | (F.col("pages") < CONSTANT_PAGES)
    # A place without text of its own passes its score on to what stands inside; the page as a whole does not.
    varies = F.when(F.col("chars") > 0, differs).otherwise(F.col("place") != 0).cast("int")
    score = F.when(F.col("kind") == 2, 2 + varies).when(
        (F.col("kind") == 1) & (2 * F.col("linked") <= F.col("chars")), varies).otherwise(0)
    frequent = tokens.join(roots, "host").where(F.col("pages") >= FREQUENT * F.col("all"))
    classes = frequent.groupBy("host", "everywhere", "vector").agg(F.collect_list(F.struct("place", score.alias("score"))).alias("tokens"))
    valid = classes.where((F.size("tokens") > 1) | (F.col("vector") == F.col("everywhere")))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("tokens")).select(
        "host", F.col("tokens.place").alias("places"), F.col("tokens.score").alias("scores"))


def filled_slots(places: dict[int, Place], template: dict[int, int]) -> dict[int, int]:
    """For each place, the nearest one around it, or itself, that the template has."""
    known = {key: key for key in template}
    for place in places.values():
        path = []
        while place and place.key not in known:
            path.append(place.key)
            place = place.above
        if place:
            known.update(dict.fromkeys(path, known[place.key]))
    return known


def main_text(html: str, template: dict[int, int]) -> str:
    """What a page has in the article slots of its template, as one line.

    The slots with the highest score that the page has are its article.  Where it has none, as
    on a page unlike the rest of its host, its own places are the template.
    """
    found = [*texts(html)]
    places, chars, linked = {}, Counter(), Counter()
    for place, text, link in found:
        if place:
            places[place.key] = place
            chars[place.key] += len(text)
            linked[place.key] += len(text) * link
    slots = filled_slots(places, template)
    scores = {}
    for key, place in places.items():
        if place.kind and key in slots:
            scores[key] = template[slots[key]]
            if key not in template:
                if place.kind == 2:  # an article that few pages of the host mark
                    scores[key] = scores[key] if scores[key] > 1 else 3
                elif 2 * linked[key] > chars[key]:
                    scores[key] = 0
    if scores and not any(scores.values()):
        scores = {key: place.kind for key, place in places.items()}
    best = max(scores.values(), default=0)
    return " ".join("".join(
        unescape(text) if place else text for place, text, _ in found
        if not place or (best and scores.get(place.key) == best)).split())


def extracted(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    The text is the page's article: character references decoded, white space as
    single spaces, empty if there is none or ``html`` is NULL.  Other columns are
    ignored and repeated rows each get their row.  Broken markup of any length is
    read in time proportional to it.
    """
    hosted = pages.select("page_id", "url", host("url").alias("host"), "html")
    known = sized(settled(templates(hosted.drop("url"))))

    @F.pandas_udf("string")
    def text(html: pd.Series, places: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", dict(zip(p, s, strict=True)) if p is not None else {})
                          for h, p, s in zip(html, places, scores, strict=True)], dtype=object)

    return hosted.join(known, "host", "left").select("page_id", "url", text("html", "places", "scores").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, and its length."""
    return extracted(read(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))
