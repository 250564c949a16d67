"""The corpus pipeline on a small table folder."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import DOC


def made_up(seed, words=120):
    """Invented text of some 900 bytes."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def test_long_texts_survive_repeated_rows_and_copies_without_id(spark, sf_small):
    a, b, c, d, e = map(made_up, range(5))
    rows = [(1, a), (1, a), (1, a), (None, b), (2, b), (None, c), (None, c), (3, e), (4, None), (None, "")]
    rows += [(3, d), (5, d + " end"), (None, d + " END")]
    docs = spark.createDataFrame(rows, DOC)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf_small), "stage")
    got = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)
    # Of the near copies, the one that has a doc_id of its own stays.
    assert got == sorted([(1, a), (2, b), (None, c), (5, d + " end"), (3, e), (4, "")], key=str)


def test_other_columns_and_broken_characters_stay(spark, sf_small):
    """Columns named like those that the stages add, and texts with replacement characters, as crawled text has them."""
    names = ["gone_id", "shared", "rest", "text_sha256", "row_id", "key", "row", "doc", "kept", "n"]
    passage = made_up(50) + " ж"
    # The last byte of the characters before the passage is the same, so it belongs to what repeats.
    texts = [f"{made_up(60)} \ufffd ж{passage}", f"{made_up(61)} Ѷ{passage}\ufffd {made_up(62)}", "\ufffd" * 3, made_up(63)]
    rows = [(i, t, *(f"{c}{i}" for c in names)) for i, t in enumerate(texts)] + [(0, texts[0], *(f"{c}0" for c in names))]
    docs = spark.createDataFrame(rows, DOC + "".join(f", {c} string" for c in names))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf_small), "stage")
    got = sorted(docs.collect())
    assert [tuple(r)[2:] for r in got] == [r[2:] for r in rows[:4]]
    cut = [f"{made_up(60)} \ufffd ", f"{made_up(61)} \ufffd {made_up(62)}", *texts[2:]]
    assert [r.text for r in got] == cut


def test_rejected_rows_go_alone(spark, sf_small, monkeypatch):
    def scores(docs, labels, also):
        return docs.selectExpr("doc_id", "int(coalesce(text, '') NOT LIKE 'bad%') AS predicted", *also)

    monkeypatch.setattr(corpus_pipeline, "score_documents", scores)
    rows = [(1, "good"), (1, "bad"), (None, "bad too"), (None, "good too"), (2, None)]
    docs = corpus_pipeline.keep_good(spark, spark.createDataFrame(rows, DOC), sf_small)
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(1, "good"), (None, "good too"), (2, None)], key=str)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_every_stage_takes_effect(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] > rows[3] == rows[4] > rows[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == rows[4]
