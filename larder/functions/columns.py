"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_range(highest: ColumnOrName, lowest: ColumnOrName) -> Column:
    """Highest minus lowest price, a missing price counting as 0; never NULL."""
    return F.coalesce(_col(highest), F.lit(0.0)) - F.coalesce(_col(lowest), F.lit(0.0))


def dishes_per_page(dish_count: ColumnOrName, page_count: ColumnOrName) -> Column:
    """Dishes per page as a true division.

    0.0 when either count is missing; NULL when there are no pages but a dish
    count; otherwise ``dish_count / page_count``.
    """
    d, p = _col(dish_count), _col(page_count)
    return (
        F.when(d.isNull() | p.isNull(), F.lit(0.0))
        .otherwise(F.try_divide(d.cast("double"), p.cast("double")))
    )


def page_orientation(height: ColumnOrName, width: ColumnOrName) -> Column:
    """'vertical' when taller, 'horizontal' when wider, else 'N/A' (never NULL)."""
    h, w = _col(height), _col(width)
    return (
        F.when(h > w, F.lit("vertical"))
        .when(h < w, F.lit("horizontal"))
        .otherwise(F.lit("N/A"))
    )


def strip_outer(c: ColumnOrName, chars: str = '"') -> Column:
    """Remove every leading and trailing character found in ``chars``."""
    return F.btrim(_col(c), F.lit(chars))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def decade(d: ColumnOrName) -> Column:
    """First year of the decade of a date: ``10 * floor(year / 10)``."""
    return (F.floor(F.year(_col(d)) / F.lit(10)) * F.lit(10)).cast("bigint")


def split_all(c: ColumnOrName, sep: str = ",") -> Column:
    """Split at every separator, keeping empty tokens: k separators give k+1."""
    return F.split(_col(c), F.lit(sep), -1)


def trimmed_tokens(c: ColumnOrName, sep: str = ",", drop=("", "None")) -> Column:
    """Tokens split at ``sep``, each trimmed of spaces, without ``drop`` values."""
    tokens = F.transform(split_all(c, sep), lambda t: F.trim(t))
    return F.filter(tokens, lambda t: ~t.isin(*drop)) if drop else tokens


def parse_int_token(token: ColumnOrName) -> Column:
    """A token with outer spaces ignored read as a base-10 integer, else NULL."""
    t = F.trim(_col(token))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def upper_key(c: ColumnOrName) -> Column:
    """Upper-case with full Unicode case mapping ('ß' becomes 'SS'), no trimming."""
    return F.upper(_col(c))


# Unicode white space: ASCII controls and space, next line, no-break space,
# ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.  Written as \x{...} escapes, which Java and RE2 regexes both accept.
UNICODE_SPACE_RUN = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def name_key(c: ColumnOrName) -> Column:
    """Case folded, trimmed, inner white space runs as one space.

    Folding goes through upper case, where 'ß' becomes 'SS', so names that
    differ only in case share a key.  White space includes the no-break space
    and the other Unicode spaces.
    """
    spaced = F.regexp_replace(_col(c), UNICODE_SPACE_RUN, " ")
    return F.lower(F.upper(F.lower(F.btrim(spaced, F.lit(" ")))))


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space."""
    run = UNICODE_SPACE_RUN
    return F.regexp_replace(_col(c), f"^{run}|{run}$", "")


def city_key(c: ColumnOrName) -> Column:
    """A city name upper-cased with outer white space removed."""
    return F.upper(strip_space(c))


def _plain_letters() -> dict[str, str]:
    """Letters that Unicode composes of a base letter and marks, up to Greek Extended, and their base."""
    letters = map(chr, range(0x00C0, 0x2000))
    bases = {c: unicodedata.normalize("NFD", c)[0] for c in letters if unicodedata.decomposition(c)}
    # Strokes and the dotless i are not marks to Unicode, but readers drop them alike.
    return {c: b for c, b in bases.items() if b != c and b.isalpha()} | dict(zip("ØøŁłĐđı", "OoLlDdi", strict=True))


_PLAIN = _plain_letters()


def loose_name_key(c: ColumnOrName) -> Column:
    """A name reduced to lower-case unaccented letters and digits, with every
    run of other characters (spaces, brackets, quotes, punctuation) as one
    space: '[THE CAFÉ  Straße]' and 'the cafe strasse' give the same key.
    Accents count for nothing whether composed with their letter or not."""
    unmarked = F.regexp_replace(F.replace(_col(c), F.lit("ß"), F.lit("ss")), r"\p{M}+", "")
    plain = F.translate(unmarked, "".join(_PLAIN), "".join(_PLAIN.values()))
    return F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "))
