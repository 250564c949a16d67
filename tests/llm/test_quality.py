"""Quality scores: held-out accuracy and odd inputs."""

import os
import zlib

import numpy as np

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.quality import document_quality, score_documents, train_trees


def test_held_out_accuracy(spark, sf_mid):
    scores = document_quality(spark, sf_mid).toPandas()
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).toPandas()
    both = scores.merge(labels, on="doc_id")
    assert (both.held_out == both.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)).all()
    held = both[both.held_out]
    assert len(held) > 40
    assert (held.predicted == held.quality).mean() > 0.93
    assert scores.score.between(0, 1).all()


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame(odd_rows(), DOC)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_documents(docs, none).collect()} == {0.5}
    assert score_documents(docs.limit(0), none).count() == 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = train_trees(rows[:3000], labels[:3000])
    assert ((trees.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_trees_score_like_a_plain_walk():
    rng = np.random.default_rng(1)
    rows, labels = rng.random((300, 4)), rng.integers(0, 2, 300).astype(float)
    trees = train_trees(rows, labels, trees=5, depth=3)

    def walk(row):
        total = trees.base
        for statistic, threshold, value in zip(trees.statistic, trees.threshold, trees.value):
            node = 0
            while node < len(statistic):
                node = 2 * node + (2 if row[statistic[node]] > threshold[node] else 1)
            total += value[node - len(statistic)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(trees.score(rows), [walk(r) for r in rows])


def test_learns_from_no_more_rows_than_asked_for(spark, monkeypatch):
    from tracelink.llm import quality

    seen = []
    monkeypatch.setattr(quality, "train_trees", lambda rows, labels: seen.append(len(rows)) or train_trees(rows, labels))
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('word ', int(id % 9)) AS text")
    quality.score_documents(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"), training_rows=50)
    quality.score_documents(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"))
    assert seen[0] == 50 and 700 < seen[1] < 900
