"""Places in texts as arrays of structs with ``start``, ``kind`` and ``end``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def listing(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined; ``kind`` is an index into ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
