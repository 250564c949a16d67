"""Document quality by histogram gradient-boosted trees over text statistics.

One pass over the texts computes a fixed set of statistics per document. The
trees are trained on the driver from a bounded sample of labelled documents,
on binned statistics. The finished trees are perfect binary trees flattened
into two arrays (statistic and threshold per node), which numpy walks for a
whole batch of documents at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table, saved

TRAINING_ROWS = 40_000
KEEP_SCORE = 0.3
STATISTICS = (
    "log_bytes", "lower", "upper", "digit", "space", "newline", "stop", "comma", "symbol", "non_ascii",
    "word_length", "distinct_words", "repeated_neighbours", "distinct_lines", "line_words", "capital_words",
    "symbol_words", "compressed",
)

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".!?", ",;:'\"-()")


def _class_table() -> np.ndarray:
    """For each byte value, a row that marks its character class."""
    table = np.zeros((256, len(_CLASSES) + 2))
    for column, chars in enumerate(_CLASSES):
        table[[ord(c) for c in chars], column] = 1
    table[:128, -2] = table[:128].sum(axis=1) == 0
    table[128:, -1] = 1
    return table


_TABLE = _class_table()


def text_statistics(text: str) -> list[float]:
    """The values of STATISTICS for one whole text; all zero for an empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    data = text.encode()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _TABLE / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [
        np.log1p(len(data)),
        *shares,
        (len(text) - len(words)) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        sum(map(str.isupper, words)) / n,
        sum(not w.isalnum() for w in words) / n,
        len(zlib.compress(data, 1)) / len(data),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth: node i has the children 2i+1 and 2i+2, leaves come last."""

    statistic: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.statistic.shape[1]
        for statistic, threshold, value in zip(self.statistic, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[at, statistic[node]] > threshold[node])
            total += value[node - inner] if node.size else 0
        return 1 / (1 + np.exp(-total))


def train_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    smoothing: float = 5.0,
) -> Trees:
    """Fit trees to 0/1 labels with second-order logistic boosting over binned statistics.

    Without rows every score is 0.5; with a single label the score is its smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner, count = float(np.log(share / (1 - share))), 2**depth - 1, rows.shape[1]
    statistic, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(set(labels.tolist())) < 2:
        return Trees(statistic, threshold, value, base)
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(count)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(count)])
    total = np.full(len(rows), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for j in range(count):
                key = (node - first) * bins + binned[j]
                g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(key, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = (
                    g**2 / (h + smoothing)
                    + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing)
                    - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
                )[:, : len(edges[j])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(axis=1)
                gain = gain[np.arange(width), cut]
                better = gain > best + 1e-9
                best = np.where(better, gain, best)
                statistic[t, first : first + width][better] = j
                threshold[t, first : first + width][better] = edges[j][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), statistic[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smoothing)
        total += value[t, leaf]
    return Trees(statistic, threshold, value, base)


def document_statistics(docs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``also`` and the text statistics, in the order of STATISTICS."""
    names = ["doc_id", *also]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(rows, pa.list_(pa.float64()))], [*names, "statistics"]
            )

    rows = docs.select(*names, "text")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(run, f"{kinds}, statistics array<double>")


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of the ID; their labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    keep_score: float = KEEP_SCORE,
    also: Sequence[str] = (),
) -> DataFrame:
    """doc_id, held_out, score, predicted and the columns ``also`` for each row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality (1: good). At most ``training_rows``
    labelled documents are learnt from, chosen by a hash of their ID; held-out
    documents and rows without a label never are. A null text is scored as an
    empty one, and rows without doc_id are scored but not held out.
    """
    found = saved(document_statistics(docs, also), "text-statistics")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    usable = found.join(known, "doc_id").where(~is_held_out())
    # Hashes are spread evenly, so this bound lets few more than the wanted rows through to the one task that sorts them.
    share = min(1.0, (1.1 * training_rows + 100) / max(1, usable.count()))
    bound = min(2**63 - 1, int((share - 0.5) * 2**64))
    sample = (
        usable.where(F.xxhash64("doc_id") <= bound)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
        .select("statistics", "quality")
        .toPandas()
    )
    rows = np.array(sample["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    trees = train_trees(rows, sample["quality"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = trees.score(values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(score),
                    pa.array((score >= keep_score).astype(np.int32)),
                    *(batch.column(c) for c in also),
                ],
                ["doc_id", "held_out", "score", "predicted", *also],
            )

    kind = found.schema["doc_id"].dataType.simpleString()
    more = "".join(f", {c} {found.schema[c].dataType.simpleString()}" for c in also)
    return found.withColumn("held_out", is_held_out()).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double, predicted int{more}"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the documents table, learnt from its labels table."""
    return score_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
