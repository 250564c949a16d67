"""Packing documents into training sequences with a bounded number of open windows.

Each task streams its documents and keeps a fixed number of partly filled
sequences open. A document goes to the open sequence that it fits most
tightly. When none fits, the fullest one is topped up with the head of the
document and emitted. What is still open at the end of a task is small; those
leftovers are packed again in groups of tasks, and the tail of a group is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table, file_bytes, saved

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 16
MERGED_TASKS = 32
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_CHARS = 64
END_OF_DOCUMENT = (1).to_bytes(4, "little")
PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("open", pa.bool_()),
        ("ids", pa.binary()),
    ]
)
PIECE_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, open boolean, ids binary"
)


class ChunkTokenizer:
    """Token ids as little-endian 32-bit values, remembered per chunk between white space.

    Holds for vocabularies whose tokens never span or keep white space. Texts
    with special-token strings, or with characters that only one of Python
    and the tokenizer takes for white space, are encoded whole.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition.decode())
        # The same merges without the text clean-up, for words that it would not change.
        self.merger = Tokenizer.from_str(definition.decode())
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.word_end = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.word_end[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
        kept = [c for c in spaces if self.encode_whole(c)]
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(map(re.escape, [*kept, *special]))) if kept or special else None
        self.by_chunk = self.encode_whole("a a\n\tb") == b"".join(map(self.encode_whole, "aab"))
        self.plain = self.encode_whole("Ab, A.") == b"".join(map(self.encode_whole, ["ab", ",", "a", "."]))
        self.seen: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if not self.by_chunk or (self.whole and self.whole.search(text)):
            return self.encode_whole(text)
        chunks = text.split()
        try:
            return b"".join(map(self.seen.__getitem__, chunks))
        except KeyError:
            pass
        if len(self.seen) > REMEMBERED_CHUNKS:
            self.seen = {}
        seen, own = self.seen, {}
        # A letter run followed by one mark is two tokens' worth of text, and ASCII case does not matter.
        parts = {c: self.split_mark(c) for c in set(chunks) if c not in seen}
        new = list({p for pair in parts.values() for p in pair if p not in seen})
        for p, ids in self.encode_parts(new):
            (seen if len(p) <= REMEMBERED_CHARS else own)[p] = ids
        fresh = set(new)
        for c, pair in parts.items():
            if pair[0] != c:
                # A new word is remembered once, and its other forms when they come again.
                keep = len(c) <= REMEMBERED_CHARS and pair[0] not in fresh
                (seen if keep else own)[c] = b"".join([seen[p] if p in seen else own[p] for p in pair])
        return b"".join([seen[c] if c in seen else own[c] for c in chunks])

    def encode_parts(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids; plain lower-case words are merged in one call."""
        words = [p for p in parts if self.plain and p.isalpha() and p == p.lower() and is_normalized("NFC", p)]
        if words:
            ids = np.array(self.merger.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.word_end[ids]) + 1)).tolist()
            if len(ends) == len(words):
                data = ids.tobytes()
                yield from ((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))
                parts = list(set(parts).difference(words))
        for p, e in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            yield p, self.pack(e.ids)

    def split_mark(self, chunk: str) -> tuple[str, ...]:
        """``chunk`` as parts that are tokenized apart, in lower case where that is plain.

        The text clean-up may turn the last letter into a letter and a combining
        sign, which the tokenizer keeps together with the mark.
        """
        word = chunk[:-1]
        stays = lambda: chunk.isascii() or (is_normalized("NFC", word) and word[-1].lower()[-1].isalpha())
        if self.plain and chunk[-1] in ".,;:!?" and word.isalpha() and stays():
            return (chunk[:-1].lower() if chunk.isascii() else chunk[:-1], chunk[-1])
        return (chunk.lower() if self.plain and chunk.isascii() else chunk,)


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> ChunkTokenizer:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkTokenizer(definition)


class Packer:
    """Online best-fit packing; ``emit`` receives finished sequences as lists of pieces."""

    def __init__(self, size: int, windows: int, first_id: int):
        self.size, self.windows, self.next_id = size, windows, first_id
        self.open: list[list] = []  # [tokens, pieces]
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple], still_open: bool = False, keep_ids: bool = False) -> None:
        """Add the rows of one sequence."""
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            n = len(ids) // 4
            kept = ids if still_open or keep_ids else None
            self.rows.append((doc_id, start, n, zlib.crc32(ids), doc_tokens, self.next_id, offset, still_open, kept))
            offset += n
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes, keep_ids: bool = False) -> None:
        """Place one run of tokens, cutting it where a sequence is full."""
        while ids:
            n = len(ids) // 4
            if n >= self.size:
                take = self.size
                self.close([(doc_id, start, doc_tokens, ids[: 4 * take])], keep_ids=keep_ids)
            else:
                fits = [w for w in self.open if self.size - w[0] >= n]
                if fits:
                    window, take = max(fits, key=lambda w: w[0]), n
                elif len(self.open) < self.windows:
                    window, take = [0, []], n
                    self.open.append(window)
                else:
                    window = max(self.open, key=lambda w: w[0])
                    take = self.size - window[0]
                window[0] += take
                window[1].append((doc_id, start, doc_tokens, ids[: 4 * take]))
                if window[0] == self.size:
                    self.close(window[1], keep_ids=keep_ids)
                    self.open = [w for w in self.open if w is not window]
            start, ids = start + take, ids[4 * take :]

    def take_rows(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[] for _ in PIECE]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, PIECE)], schema=PIECE)


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    size: int = SEQUENCE_TOKENS,
    windows: int = OPEN_WINDOWS,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens; one row per piece.

    Each document is its token ids followed by id 1, so a null or empty text
    is one token. Columns: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, and the piece's ids (little-endian, 32 bits each)
    with ``keep_ids``. Repeated rows are packed as often as they occur.
    ``size`` must be a power of two.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        packer = Packer(size, windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + END_OF_DOCUMENT
                packer.add(doc_id, 0, len(ids) // 4, ids, keep_ids)
                if len(packer.rows) >= 10_000:
                    yield packer.take_rows()
        for _, pieces in packer.open:
            packer.close(pieces, still_open=True)
        yield packer.take_rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, windows, (1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], row["doc_tokens"], row["ids"], keep_ids)
        # Let the open sequences fill each other until at most one is left.
        rest = [piece for _, pieces in sorted(packer.open, key=lambda w: -w[0]) for piece in pieces]
        packer.open, packer.windows = [], 1
        for piece in rest:
            packer.add(*piece, keep_ids)
        # The last one is cut into the powers of two that make up its length.
        left, pieces = packer.open[0] if packer.open else (0, [])
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            part = []
            while room:
                doc_id, start, doc_tokens, ids = pieces.pop(0)
                take = min(room, len(ids) // 4)
                part.append((doc_id, start, doc_tokens, ids[: 4 * take]))
                if take < len(ids) // 4:
                    pieces.insert(0, (doc_id, start + take, doc_tokens, ids[4 * take :]))
                room -= take
            packer.close(part, keep_ids=keep_ids)
        yield packer.take_rows()

    packed = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_DDL), "packed")
    task = F.shiftright("sequence_id", 32)
    tasks = (packed.agg(F.max(task)).first()[0] or 0) + 1
    leftovers = (
        packed.where("open")
        .repartition(-(-tasks // MERGED_TASKS), F.floor(task / MERGED_TASKS))
        .sortWithinPartitions("sequence_id", "offset")
    )
    pieces = packed.where("NOT open").unionByName(leftovers.mapInArrow(merge, PIECE_DDL))
    return pieces.drop("open") if keep_ids else pieces.drop("open", "ids")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), file_bytes(tokenizer_path, "word_bpe_49k.json"))
