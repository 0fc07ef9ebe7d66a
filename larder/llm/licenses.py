"""License statements in texts, recognised by conditional compression.

A sentence that speaks of rights is compressed alone and again with each license's
statements as a zstandard dictionary.  The licenses that save most are then compared
with it word by word: one is confirmed if little differs, and nothing that tells
licenses apart, such as a version or the word "Lesser".  Sentences that several
licenses share go to the one that most statements of the same text can come from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.spans import listing
from larder.llm.tables import read

# SPDX identifiers and the names by which short notices call the licenses.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
NOTICES = ("Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Distributed under the terms of the {}.",
           "This work is licensed under the {}.", "This software is available under the {}.")
_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_GNU_HEADER = """{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published
by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version. {0} is distributed
in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {2} for more details. You should have received a copy of the GNU {2} along with {5}."""
# Wording of the licenses that stand whole in source files; of the others, their title and the header for source files.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS.""",
    "BSD-2-Clause": f"{_CONDITIONS} {_DISCLAIMER}",
    "BSD-3-Clause": f"""{_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission. {_DISCLAIMER}""",
    "Apache-2.0": """Apache License Version 2.0, January 2004. Licensed under the Apache License, Version 2.0 (the "License"). You
may not use this file except in compliance with the License. You may obtain a copy of the License at the address below. Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007. " + _GNU_HEADER.format(
        "This program", ":", "Affero General Public License", ",", "3", "this program"),
    "GPL-2.0": "GNU General Public License Version 2, June 1991. " + _GNU_HEADER.format(
        "This program", ";", "General Public License", ";", "2", "this program"),
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007. " + _GNU_HEADER.format(
        "This program", ":", "General Public License", ",", "3", "this program"),
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999. " + _GNU_HEADER.format(
        "This library", ";", "Lesser General Public License", ";", "2.1", "this library"),
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007. " + _GNU_HEADER.format(
        "This library", ":", "Lesser General Public License", ",", "3", "this library"),
    "MPL-2.0": """Mozilla Public License Version 2.0. This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at the address below.""",
    "CC0-1.0": """Creative Commons CC0 1.0 Universal license. To the extent possible under law, the author has waived all
copyright and related or neighboring rights to this work and dedicated it to the public domain.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "proprietary": """All rights reserved. No part of this work may be reproduced without the prior written permission of
the publisher.""",
}
# Licenses of which every sentence stands in another one too.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
# Words that tell licenses apart, so a block and its license must agree in them.
_TELLING = re.compile(r"(?<=\bversion )\d[.\d]*|(?<=\bv )\d[.\d]*|\b(?:affero|lesser|library|gnu|mozilla|apache|bsd|isc|mit|cc0|[23]-clause"
                      r"|cc by|by-nc|by-nd|by-sa|attribution(?:-[a-z]+)?)\b")
LICENSES = sorted({*NAMES, *TEXTS})

# A block is a sentence or line that has one of these words.
_CUE = re.compile(r"licen[sc]e|rights|permission|permitted|redistribut|warrant(?:y|ies)|public domain|free software"
                  r"|(?:released|distributed|available) under", re.IGNORECASE)
_END = re.compile(r"[.!?](?=\s|$)(?<!\bv\.)(?<!\b\d\.)|\n\s*\n|\n(?=[^a-z])(?!\s*[Vv]ersion)")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Longer sentences are compared in parts of so many characters that overlap by half.
PART = 2_000

LEVEL = 3
FINALISTS = 6
# Least share of a block's words that the license must have in the same order.
AGREEMENT = 0.8


def wording(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def telling(words: list[str]) -> set[str]:
    return set(_TELLING.findall(" ".join(words)))


def templates() -> dict[str, list[str]]:
    """The sentences of each license: its short notices and its own text."""
    return {name: [*(n.format(NAMES[name]) for n in NOTICES if name in NAMES),
                   *(TEXTS[name][a:b] for a, b in sentences(TEXTS.get(name, "")))] for name in LICENSES}


def sentences(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    for end in (*(m.end() for m in _END.finditer(text)), len(text)):
        if text[start:end].strip():
            yield start, end
        start = end


class Recogniser:
    """Names the licenses that a block of text can come from."""

    def __init__(self, known: dict[str, list[str]]):
        self.names_of = lru_cache(maxsize=10_000)(self._names_of)  # notices repeat from file to file
        self.licenses = [*known]
        self.wordings = [[wording(statement) for statement in statements] for statements in known.values()]
        self.alone = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.given = []
        for statements in known.values():
            dictionary = zstandard.ZstdCompressionDict(" ".join(" ".join(wording(s)) for s in statements).encode(),
                                                       dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.given.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))

    def _names_of(self, block: str) -> frozenset[str]:
        words = wording(block)
        if len(words) < 3:
            return frozenset()
        plain = " ".join(words).encode()
        size = len(self.alone.compress(plain))
        saved = [size - len(c.compress(plain)) for c in self.given]
        finalists = sorted(range(len(saved)), key=lambda i: -saved[i])[:FINALISTS]
        shares = {i: max(agreement(words, statement) for statement in self.wordings[i]) for i in finalists}
        best = max(shares.values())
        return frozenset(self.licenses[i] for i in finalists if shares[i] == best >= AGREEMENT)


def agreement(words: list[str], statement: list[str]) -> float:
    """Share of a block's words that the statement has in the same order; 1 if it holds the whole statement.

    It is 0 if what tells licenses apart differs between the block and the part of the statement it repeats.
    """
    matcher = SequenceMatcher(None, words, statement, False)
    whole = matcher.find_longest_match()
    if whole.size == len(statement):
        return 1.0
    same = [m for m in matcher.get_matching_blocks() if m.size]
    share = sum(m.size for m in same) / len(words)
    if share < AGREEMENT or telling(words) != telling(statement[same[0].b:same[-1].b + same[-1].size]):
        return 0.0
    return share


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Sentences that speak of rights, once each; long ones as overlapping parts."""
    last = 0
    for cue in _CUE.finditer(text):
        if cue.start() < last:
            continue
        start = last
        for end in _END.finditer(text, start, cue.start()):
            start = end.end()
        end = _END.search(text, cue.end())
        last = end.start() if end else len(text)
        while text[start].isspace():
            start += 1
        if last - start <= PART:
            yield start, last
            continue
        for part in range(start, last - PART // 2, PART // 2):
            if _CUE.search(text, part, min(part + PART, last)):
                yield part, min(part + PART, last)


def statements(text: str, recogniser: Recogniser) -> list[tuple[int, str, int]]:
    """``(start, license, end)`` of a text's statements; parts of one sentence are joined."""
    found = [(start, names, end) for start, end in blocks(text) if (names := recogniser.names_of(text[start:end]))]
    votes = Counter(name for _, names, _ in found for name in names)
    out: list[tuple[int, str, int]] = []
    for start, names, end in found:
        named = [n for n in names if votes[n] == max(votes[other] for other in names)]
        if len(named) > 1:
            named = [n for n in named if PART_OF.get(n) in named]
        if not named:
            continue
        if out and out[-1][1] == named[0] and start < out[-1][2]:
            start = out.pop()[0]
        out.append((start, named[0], end))
    return out


def license_spans(docs: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text)``.

    Spans give ``start``, ``kind`` (an index into the licenses' names in order)
    and ``end`` in code points.  A sentence that several licenses share is named only if the
    text shows which one it is.  NULL counts as empty text; other columns are
    ignored and repeated rows each get their row.
    """
    known = known or templates()

    @F.pandas_udf("array<struct<start:int,kind:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        recogniser, names = Recogniser(known), [*known]
        return pd.Series([[(start, names.index(name), end) for start, name, end in statements(text or "", recogniser)]
                          for text in texts], dtype=object)

    return docs.select("doc_id", scan("text").alias("spans"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License statements of every document: how many, which licenses, and where."""
    found = license_spans(read(spark, tables, "documents"))
    names = F.array(*map(F.lit, LICENSES))
    return found.select("doc_id", F.size("spans").cast("long").alias("n_statements"), F.array_join(F.array_sort(
        F.array_distinct(F.transform("spans", lambda s: F.get(names, s["kind"])))), ",").alias("licenses"),
        listing(F.col("spans"), LICENSES).alias("spans"))
