"""Repeated passages by a common-prefix interval tree over a sparse suffix array.

Every window of ``length`` bytes is assigned to the smallest hashed string of
GRAM bytes in it, its anchor. Equal windows have equal anchors at the same
place, so a window can only repeat where its anchor does, and only the
suffixes that start at repeated anchors need to be sorted: one per some eighty
bytes of repeated text.

The suffixes of an anchor are sorted by Spark and scanned with a stack of
common-prefix intervals. Where intervals merge, all their suffixes share a
prefix, and the text to the left of the anchor decides how far each repeat
reaches: suffixes are kept in the order of their left sides, so the longest
left match of a suffix with any other occurrence is found beside it. This
gives each occurrence its full maximal repeat and not only the one that it
shares with its neighbour in the suffix array. Anchors whose whole surroundings
are equal are settled by counting and enter the tree once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table, in_small_batches, saved

LENGTH = 200
GRAM = 32
#: Long texts are searched for anchors in parts of this many bytes, which overlap by a window.
PART = 8 << 20
_PLACE_BITS = np.uint64(24)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on, by doubling."""
    found, size = _mix(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    while size < GRAM:
        found = _mix(found[:-size] * np.uint64(0x9FB21C651E98DF25) + found[size:])
        size *= 2
    return found


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows of ``data``: hash, place, and the first and last start of their windows."""
    out = []
    for base in range(0, max(0, len(data) - length + 1), PART):
        part = np.frombuffer(data, np.uint8)[base : base + PART + length - 1]
        hashes = _gram_hashes(part)
        low = np.uint64(1) << _PLACE_BITS
        least, span, size = (hashes & ~(low - np.uint64(1))) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1, 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(part) - length + 1], least[span - size :][: len(part) - length + 1])
        place = (least & (low - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        out.append((hashes[place[first]].view(np.int64), place[first] + base, first + base, last + base))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 4


def _common(x: int, y: int, width: int) -> int:
    """Equal leading bytes of two byte strings given as numbers of ``width`` bytes."""
    return width - ((x ^ y).bit_length() + 7) // 8


def scan_intervals(suffixes: list[tuple[bytes, bytes]], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far each occurrence of an anchor repeats to the left and right of its start; (0, 0) if it does not.

    ``suffixes`` has (right, left) of each occurrence, sorted: the text from
    the anchor on, and the text before it read backwards.
    """
    width = 2 * length
    rights = [int.from_bytes(r.ljust(width, b"\0")) for r, _ in suffixes]
    lefts = [int.from_bytes(b.ljust(width, b"\0")) for _, b in suffixes]
    best = [(0, 0)] * len(suffixes)

    def merge(one: list, two: list, shared: int) -> list:
        """Join two intervals whose suffixes share ``shared`` bytes; the smaller goes into the larger."""
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        for item in small:
            at = bisect_left(large, item)
            for other in large[max(0, at - 1) : at + 1]:
                i, j = item[1], other[1]
                before = min(_common(lefts[i], lefts[j], width), len(item[0]), len(other[0]))
                if before + shared >= length:
                    best[i] = max(best[i][0], before), max(best[i][1], shared)
                    best[j] = max(best[j][0], before), max(best[j][1], shared)
            large.insert(at, item)
        return large

    stack: list[tuple[int, list]] = []
    for i, (right, left) in enumerate(suffixes):
        if i:
            shared = min(_common(rights[i - 1], rights[i], width), len(right), len(suffixes[i - 1][0]))
            _, top = stack.pop()
            while stack and stack[-1][0] >= shared:
                depth, below = stack.pop()
                top = merge(below, top, depth)
            stack.append((shared, top))
        stack.append((width, [(left, i)]))
    while len(stack) > 1:
        _, top = stack.pop()
        depth, below = stack.pop()
        stack.append((depth, merge(below, top, depth)))
    return best


def _anchor_table(rows: DataFrame, length: int) -> DataFrame:
    """key, gram, place, first and last window start, and a hash of all text in those windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "gram", "around", "place", "before", "after"]
        for batch in batches:
            parts = [[np.empty(0, np.int64)] for _ in names]
            for key, data in zip(batch.column("key").to_pylist(), batch.column("body").to_pylist()):
                gram, place, first, last = anchors(data, length)
                view = memoryview(data)
                around = [
                    xxhash.xxh3_64_intdigest(view[a:b], p)
                    for a, b, p in zip(first.tolist(), (last + length).tolist(), (place - first).tolist())
                ]
                found = np.full(len(gram), key), gram, np.array(around, np.uint64).view(np.int64), place, place - first, last + length - place
                for column, values in zip(parts, found):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)).cast(t) for c, t in zip(parts, [pa.int64()] * 4 + [pa.int32()] * 2)], names
            )

    return rows.mapInArrow(run, "key long, gram long, around long, place long, before int, after int")


def _surroundings(wanted: DataFrame) -> DataFrame:
    """Cut the text around each wanted anchor out of its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (w["gram"], w["around"], data[w["place"] : w["place"] + w["after"]], data[w["place"] - w["before"] : w["place"]][::-1])
                for data, wants in zip(batch.column("body").to_pylist(), batch.column("wanted").to_pylist())
                for w in wants
            ]
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["gram", "around", "right", "left"])

    return wanted.mapInArrow(run, "gram long, around long, right binary, left binary")


def _reaches(suffixes: DataFrame, length: int) -> DataFrame:
    """Scan the sorted suffixes of each anchor; (gram, around, before, after) for those that repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = []
        for gram, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            for row, (before, after) in zip(group, scan_intervals([r[2:] for r in group], length)):
                if after:
                    found.append((gram, row[1], before, after))
            if len(found) > 50_000:
                yield batch(found)
                found = []
        yield batch(found)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["gram", "around", "before", "after"])

    ordered = suffixes.repartition("gram").sortWithinPartitions("gram", "right", "left")
    return ordered.select("gram", "around", "right", "left").mapInArrow(run, "gram long, around long, before int, after int")


def _with_key(docs: DataFrame) -> DataFrame:
    """doc_id, body and a 64-bit key of both; fully repeated rows share a key."""
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select("doc_id", body.alias("body")).withColumn("key", F.xxhash64("doc_id", "body"))


def repeated_ranges(rows: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """All occurrences of repeats of at least ``length`` bytes in ``rows`` (key, body).

    Returns (key, repeat, start, end), where occurrences of one repeat share
    ``repeat``, and the bodies of all rows that may have one.
    """
    found = saved(_anchor_table(rows.where(F.length("body") >= length).select("key", "body"), length), "anchors")
    # The small side of each join is written first: then Spark can split a very common anchor over several tasks.
    repeated = saved(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeated-grams")
    found = saved(found.join(repeated, "gram", "left_semi"), "repeated-anchors")
    bodies = saved(rows.select("key", "body").join(found.select("key").distinct(), "key", "left_semi"), "repeating-texts")
    kinds = found.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "place", "before", "after")).alias("one")
    )
    kinds = saved(kinds, "surroundings")
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("gram")
    wanted = kinds.join(several, "gram", "left_semi").groupBy("one.key").agg(
        F.collect_list(F.struct("gram", "around", "one.place", "one.before", "one.after")).alias("wanted")
    )
    reaches = saved(_reaches(_surroundings(bodies.join(wanted, "key").select("body", "wanted")), length), "repeats")
    reaches = reaches.groupBy("gram", "around").agg(F.max("before").alias("to_left"), F.max("after").alias("to_right"))
    same = kinds.where("n > 1").select("gram", "around", F.lit(True).alias("same"))
    reaches = saved(reaches.join(same, ["gram", "around"], "full"), "reaches")
    # Where all surroundings are equal to others, all of their text repeats.
    left = F.when(F.col("same"), F.col("before")).otherwise(F.col("to_left"))
    right = F.when(F.col("same"), F.col("after")).otherwise(F.col("to_right"))
    ranges = found.join(reaches, ["gram", "around"]).select(
        "key", F.col("gram").alias("repeat"), (F.col("place") - left).alias("start"), (F.col("place") + right).alias("end")
    )
    return ranges, bodies


def merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def whole_characters(spans: list[tuple[int, int]], data: bytes) -> list[tuple[int, int]]:
    """Spans widened to the borders of the UTF-8 characters that they cut through."""
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    out = []
    for start, end in spans:
        while start and inside(start):
            start -= 1
        while inside(end):
            end += 1
        out.append((start, end))
    return merged(*zip(*out)) if out else []


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_characters: bool = False) -> DataFrame:
    """(doc_id, key, n_removed, n_spans, kept, kept_sha256) of the documents that lose text.

    Every byte in a string of ``length`` bytes that also starts elsewhere, in
    the same document or another, goes; ``kept`` is the rest as bytes. With
    ``keep_characters``, the rest of a character that is cut goes as well.
    """
    rows = _with_key(in_small_batches(docs))
    ranges, bodies = repeated_ranges(rows, length)
    per_text = ranges.distinct().groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, data, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("key", "body", "starts", "ends"))):
                spans = merged(starts, ends)
                if keep_characters:
                    spans = whole_characters(spans, data)
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((key, len(data) - len(kept), len(spans), kept, hashlib.sha256(kept).hexdigest()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["key", "n_removed", "n_spans", "kept", "kept_sha256"]
            )

    schema = "key long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return bodies.join(per_text, "key").select("key", "body", "starts", "ends").mapInArrow(run, schema)


def mark_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for each row of ``docs`` (doc_id, text).

    A null text counts as empty; texts shorter than ``length`` bytes lose
    nothing. Rows that repeat another row in full lose all of a long text.
    """
    cut = without_repeats(docs, length).drop("kept").dropDuplicates(["key"])
    rows = _with_key(docs).select("doc_id", "key", F.length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("whole"))
    return rows.join(cut, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``, and ``n_chars`` set anew where it exists.

    A character that a passage cuts through goes as well. Rows stay, with an
    empty text if all of it repeats.
    """
    cut = without_repeats(docs, length, keep_characters=True).select("key", F.col("kept").cast("string").alias("rest"))
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(F.xxhash64("doc_id", body).alias("key"), F.struct("*").alias("doc")).join(cut.dropDuplicates(["key"]), "key", "left")
    changed = {"text": F.coalesce("rest", "doc.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return mark_repeats(corpus_table(spark, data_dir, "documents"))
