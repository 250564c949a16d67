"""Spelling variants against comparing all pairs of words."""

import random
from collections import Counter

import pytest

from tracelink.llm.spelling import near_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def invented_words(seed, n, letters="abcé", low=4, high=9):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(low, high))) for _ in range(n)}
    return sorted(words | {"aaaa", "aaaaa", "aaaaaa", "abababab", "ababababa"})


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_near_words_are_all_found(spark, letters):
    words = invented_words(3, 400, letters)
    want = {(a, b) for a in words for b in words if a < b and near(a, b)}
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_forms_and_roots(spark):
    rng = random.Random(5)
    n = {w: rng.choice([1, 4, 5, 6, 30, 31, 160, 900]) for w in invented_words(4, 250, "abc", 6, 8)}
    n |= {"tiny": 50, "colour": 1000, "color": 900, "colours": 150, "coulours": 20}
    rows = [(w, 0) for w, k in n.items() for _ in range(k)] + [(None, 1), ("", 1)]
    kept = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    beside = {w: [v for v in kept if near(v, w)] for w in kept}
    form = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in beside.items() if vs}
    form = {w: v for w, v in form.items() if kept[v] >= 5 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = [(w, form.get(w), root(w), k, len(beside[w]), kept.get(form.get(w))) for w, k in kept.items()]
    got = spelling_variants(spark.createDataFrame(rows, "word string, root int")).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert any(root(w) not in (w, form.get(w)) for w in kept)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
