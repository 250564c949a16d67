"""Repeated passages against a set of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.repeats import mark_repeats


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    windows = Counter(d[p : p + length] for _, d in texts for p in range(len(d) - length + 1))
    out = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if windows[data[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [200, 60])
def test_removes_what_repeats(spark, length):
    rng = random.Random(length)
    word = lambda: rng.choice(["alpha", "beta", "gamma", "délta", "x", "\x00", "of the"]) + str(rng.randrange(50))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(rng.randrange(8, 60)) for _ in range(12)]
    rows = [(i, t[:3000] if t else t) for i, t in odd_rows()]
    for i in range(60):  # passages that share parts of each other, cut at any place
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            parts += [passage[rng.randrange(80) : len(passage) - rng.randrange(80)], text(rng.randrange(0, 30))]
        rows.append((1000 + i, "".join(parts)))
    rows += [(2000, "ab" * 300), (2001, "z" * 450), (2002, "z" * (length + 1)), (2003, "q" * length)]
    got = mark_repeats(spark.createDataFrame(rows, DOC), length).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, length)


def test_empty_table(spark):
    assert mark_repeats(spark.createDataFrame([], DOC)).count() == 0
