import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import packing

SCHEMA = "doc_id long, text string, length string"


def check_plan(counts, size, **options):
    plan = packing.Plan(np.array(counts), size, **options)
    sequences, ranks = defaultdict(list), defaultdict(list)
    for length, rank, n, sequence, offset in plan.places:
        for i in range(n):
            sequences[sequence + i].append((offset, length))
            ranks[length].append(rank + i)
    assert {length: sorted(r) for length, r in ranks.items()} == {
        length: [*range(n)] for length, n in enumerate(counts) if n}
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= size
    assert len(sequences) == plan.sequences
    return plan.sequences


def best_fit(counts, size):
    rooms = []
    for length in range(size, 0, -1):
        for _ in range(counts[length]):
            at = min((i for i, room in enumerate(rooms) if room >= length), key=rooms.__getitem__, default=None)
            if at is None:
                rooms.append(size - length)
            else:
                rooms[at] -= length
    return len(rooms)


def test_plans_place_every_piece_once():
    rng = random.Random(7)
    for _ in range(60):
        size = rng.choice([16, 40, 64])
        counts = [0, *(rng.choice([0, 0, 1, 3, 50]) for _ in range(size))]
        check_plan(counts, size, groups=rng.choice([1, 5, 50]))
        assert check_plan(counts, size) <= 1.03 * best_fit(counts, size) + 1


def test_real_lengths_fill_sequences():
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    least = -(-int(lengths.sum()) // 2048)
    assert packing.Plan(counts).sequences <= 1.001 * least


def test_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["some", "más", "Wörter", "\n", "12"], k=rng.choice([3, 50, 900, 5000]))), "x")
            for i in range(40)]
    rows += [(40, None, "x"), (41, "", "x"), (42, "a <|endoftext|> b", "x"), (1, "again", "x"), (None, "no id", "x")]
    got = packing.packed(spark.createDataFrame(rows, SCHEMA)).collect()
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = []
    for doc_id, text, _ in rows:
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            wanted.append((doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted(map(str, (tuple(r[:5]) for r in got))) == sorted(map(str, wanted))
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))
        assert places[0][0] == 0 and sum(places[-1]) <= 2048


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fullest_configuration():
    assert packing.fullest([7, 5, 3], [1, 1, 1], 10) == [0, 2]
    assert sorted(packing.fullest([4, 3, 2], [1, 5, 1], 12)) == [0, 1, 1, 2]


def test_missing_vocabulary_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        packing.packed(spark.createDataFrame([(1, "a", "")], SCHEMA), str(tmp_path))
