"""Near-duplicate components against comparing every pair of shingle sets."""

import random
import re

import numpy as np

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.components import components
from tracelink.llm.near import near_components


def brute_force(rows):
    """(doc_id, n_shingles, component, kept) from all pairs of plain Python sets."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                part[high] = low
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in ids)


def edited(rng, words, share):
    return [rng.choice(["new", "other", "x"]) + str(rng.randrange(999)) if rng.random() < share else w for w in words]


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows())]
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30, 400))]
        for k in range(rng.randrange(2, 25)):
            rows.append((1000 + 100 * group + k, " ".join(edited(rng, base, rng.choice([0, 0.01, 0.03, 0.05])))))
    rows += [(5000 + k, " ".join(f"s{j}" for j in range(k * 4, k * 4 + 60))) for k in range(60)]  # a long chain of links
    got = near_components(spark.createDataFrame(rows, DOC)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (2, "A b c d e f"), (3, "other words here"), (4, "other words here")]
    got = sorted(map(tuple, near_components(spark.createDataFrame(rows, DOC)).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (3, 2, 2, False), (2, 2, 2, True), (3, 1, 2, False), (4, 1, 2, False)], key=str)
    assert near_components(spark.createDataFrame([], DOC)).count() == 0


def test_components_of_random_links(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(i, i + 1) for i in range(1000, 1100)]
    part = {n: n for pair in links for n in pair}
    for _ in part:
        before = dict(part)
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
        if part == before:
            break
    want = {n: p for n, p in part.items() if any(n in pair and pair[0] != pair[1] for pair in links)}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
