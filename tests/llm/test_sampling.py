"""Sampled segmentations: distinct, reproducible, decodable, and drawn at the promised rates."""

import math
import os
from collections import Counter

import pytest

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.sampling import Segmenter, sample_segmentations
from tracelink.llm.tables import file_bytes

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_samples_of_odd_rows(spark):
    model = file_bytes(None, "piece_bpe_32k.model")
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows()) if not t or "\x00" not in t]
    docs = spark.createDataFrame(rows, DOC)
    got = sample_segmentations(docs, ["doc_id"], model).collect()
    assert got == sample_segmentations(docs, ["doc_id"], model).collect()
    assert [r.doc_id for r in got if not r.restored or r.log_inclusion > 0] == []
    by_doc = Counter(r.doc_id for r in got)
    for doc_id, text in rows:
        assert by_doc[doc_id] == len({tuple(r.ids) for r in got if r.doc_id == doc_id})
        assert by_doc[doc_id] == 1 if not text else by_doc[doc_id] <= 3
    assert sample_segmentations(docs.limit(0), ["doc_id"], model).count() == 0


def test_draws_follow_the_probabilities():
    """The first sample is an ordinary draw; later ones are draws from what is left."""
    segmenter = Segmenter(file_bytes(None, "piece_bpe_32k.model"))
    runs = segmenter.sample(["it is"] * 6000, 2, list(range(6000)))
    chance = {tuple(ids): math.exp(s) for r in runs for ids, s, _ in r}
    first = Counter(tuple(r[0][0]) for r in runs)
    pairs = Counter((tuple(r[0][0]), tuple(r[1][0])) for r in runs)
    for ids, n in first.most_common(4):
        assert abs(n / len(runs) - chance[ids]) < 0.03
    for (a, b), n in pairs.most_common(4):
        assert abs(n / len(runs) - chance[a] * chance[b] / (1 - chance[a])) < 0.03


def test_few_segmentations_are_all_found():
    segmenter = Segmenter(file_bytes(None, "piece_bpe_32k.model"))
    (samples,) = segmenter.sample(["a"], 50, [1])
    assert {tuple(s[0]) for s in samples} == {(segmenter.pieces["▁a"],), (segmenter.pieces["▁"], segmenter.pieces["a"])}
    assert all(chance == 0 for _, _, chance in samples)


def test_draws_do_not_depend_on_the_batch():
    segmenter = Segmenter(file_bytes(None, "piece_bpe_32k.model"))
    texts = ["one two three", "", "naïve 漢字 \U0001f600 text", "x" * 300, "one two three"]
    together = segmenter.sample(texts, 4, list(range(5)))
    for i, text in enumerate(texts):
        (alone,) = segmenter.sample([text], 4, [i])
        assert [(a.tolist(), p) for a, p, _ in alone] == [(a.tolist(), p) for a, p, _ in together[i]]
        assert all(segmenter.processor.decode(a.tolist()) == text for a, _, _ in alone if len(a))
