"""Token counts with a whole-token shortcut.

A SentencePiece model that never merges across a word start encodes each word
on its own. Before any text is read, every vocabulary string that begins a
word is encoded alone: those that come back as one token are proven to count
one wherever they stand as a whole word. Texts are cut at spaces, proven words
are counted by lookup, and only the remaining words go through the merges,
each distinct one once per worker while it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tracelink.llm.tables import corpus_table, file_bytes

SPACE_MARK = "▁"
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHARS = 64


class PieceCounter:
    """Counts the tokens of texts as the model's own encoder gives them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder = SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        # Words are independent only if no piece holds a word start or a line break after another character.
        self.by_word = not any(re.search(f".{SPACE_MARK}|\n", p.lstrip(SPACE_MARK), re.S) for p in pieces)
        starts = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE_MARK and SPACE_MARK not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(starts, self.encoder.encode(starts)) if len(ids) == 1}
        self.whole[""] = 1  # a space that no word follows
        # Marks that are a piece of their own and that no piece joins to a letter before them.
        self.marks = {m for m in ".,;:!?" if m in pieces and not any(re.search(rf"[^\W\d_]\{m}", p) for p in pieces)}
        self.seen: dict[str, int] = dict(self.whole)

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_word or SPACE_MARK in text:
            return len(self.encoder.encode(text))
        if "  " not in text and text[0] != " " and text[-1] != " ":
            words = text.replace("\n", " \n").split(" ")  # a line starts a part of its own
        else:
            words = re.findall(" +[^ ]*", " " + text)  # spaces stay in front of their word
        try:
            return sum(map(self.seen.__getitem__, words))
        except KeyError:
            self.learn({w for w in words if w not in self.seen})
        return sum(self.seen[w] if w in self.seen else self.rest[w] for w in words)

    def learn(self, new: set[str]) -> None:
        """Add the counts of ``new`` words: to ``seen``, or to ``rest`` for this text only if they are long."""
        if len(self.seen) > REMEMBERED_WORDS:
            old, self.seen = self.seen, dict(self.whole)
            self.rest = old
        else:
            self.rest = {}
        ended = {w for w in new if w[-1] in self.marks and w[-2:-1].isalpha()}
        stems = list({w[:-1] for w in ended if w[:-1] not in self.seen} | (new - ended))
        ids = self.encoder.encode([w[1:] if w[0] == " " else w for w in stems], num_threads=1)
        for w, n in zip(stems, map(len, ids)):
            # The encoder puts a space before the text, which a line start does not have.
            n = 1 if w == " " else n - (w[0] == "\n")
            (self.seen if len(w) <= REMEMBERED_CHARS else self.rest)[w] = n
        for w in ended:
            n = (self.seen[w[:-1]] if w[:-1] in self.seen else self.rest[w[:-1]]) + 1
            (self.seen if len(w) <= REMEMBERED_CHARS else self.rest)[w] = n


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each row of ``docs`` (doc_id, text).

    A null text counts as empty and has no tokens. Repeated rows and rows
    without doc_id are counted like any other; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the documents table under a SentencePiece model file."""
    return count_tokens(corpus_table(spark, data_dir, "documents"), file_bytes(model_path, "piece_bpe_32k.model"))
