"""Fingerprints against plain sets of digests."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import odd_rows
from tracelink.llm.fingerprints import PART, compare_versions, part_digests

VERSION = "struct<chars:int,parts:array<bigint>>"


def compared(spark, rows):
    docs = spark.createDataFrame(rows, f"key long, info struct<id:bigint>, old {VERSION}, new {VERSION}, other {VERSION}")
    return {r.info.id: r for r in compare_versions(docs, 3).collect()}


def test_likeness_is_that_of_the_digest_sets(spark):
    """Invented digests; sizes do not fit the lengths, so that many tables are too small at first."""
    rng = random.Random(3)
    digests = lambda n: [rng.getrandbits(64) - (1 << 63) for _ in range(n)]
    rows = []
    for i in range(300):
        old = digests(rng.choice([0, 1, 2, 14, 30, 60, 200]))
        new = old[: rng.randint(0, len(old))] + digests(rng.choice([0, 1, 9, 40]))
        version = lambda parts: (rng.choice([0, 1500, 4000, 9000]), rng.sample(parts, len(parts)))
        rows.append((i, (i,), version(old), version(new), version(old[::2] + digests(5) if i % 3 else digests(20))))
    got = compared(spark, rows)
    assert len(got) == len(rows)
    same = lambda a, b: len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0
    for key, _, old, new, other in rows:
        assert abs(got[key].near_new - same(old[1], new[1])) < 1e-9
        assert abs(got[key].near_other - same(old[1], other[1])) < 1e-9


def test_a_fingerprint_depends_on_its_text_alone(spark):
    texts = {(100 * n, tuple(range(7, 7 + n))) for n in range(0, 90, 7)}
    rows = [(i, (i,), (c, list(p)), (d, list(q)), (0, [])) for i, ((c, p), (d, q)) in enumerate((a, b) for a in texts for b in texts)]
    got, seen = compared(spark, rows), {}
    for key, _, old, new, _ in rows:
        for text, name in ((old, got[key].fingerprint), (new, got[key].new_fingerprint)):
            assert seen.setdefault(str(text), name) == name
    assert len(set(seen.values())) == len(seen)


def test_parts_cover_the_text_and_keep_their_place(spark):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))
    texts = [t or "" for _, t in odd_rows()] + ["x" * 5000, "\n" * 900, "長い文章です。" * 300, "ขอบคุณ" * 400]
    long = words(3000)
    rows = spark.createDataFrame([(t, t) for t in texts] + [(long, long[:9000] + "inserted " + long[9000:])], "a string, b string")
    cover = F.array_join(F.regexp_extract_all("a", F.lit(PART), F.lit(0)), "")
    got = rows.select("a", cover.alias("cover"), part_digests(F.col("a")).alias("x"), part_digests(F.col("b")).alias("y")).collect()
    assert all(r.cover == r.a for r in got)
    x, y = (set(got[-1][c]) for c in "xy")
    assert len(x) > 100 and len(x ^ y) <= 6


def test_no_rows(spark):
    assert compared(spark, []) == {}
