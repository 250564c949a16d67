"""Fill-in-middle: texts rearranged so that a model learns to write what stands between two parts.

A text is cut in three at token borders, and its parts are written in another
order behind markers. All texts of a batch are moved at once: the parts lie in
one array of bytes, each part moves by a fixed distance, and a running sum over
the changes of that distance gives every byte its new place. Restoring reads
the bytes back from these places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = 3
#: Parts in the order in which each form writes them: 0 prefix, 1 middle, 2 suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
GROUP_BYTES = 4_000_000
REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _groups(texts: pa.Array, group_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, row borders) for runs of rows of about ``group_bytes``; a longer text is one alone."""
    texts = texts.cast(pa.large_string())
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + group_bytes, "right")) - 1)
        own = borders[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]
        first = last


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    borders = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(borders), pa.py_buffer(data))


def _places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """The new place of each of ``size`` bytes, if the parts that begin at ``starts`` (ascending) move to ``targets``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(targets - starts, prepend=0))
    change[:size] += 1  # each byte lies one further than the one before it
    return np.cumsum(change[:size]) - 1


def _layout(parts: np.ndarray, order: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the markers and the parts (rows x 3 sizes) of rearranged texts start, in writing order and in text order."""
    sizes = np.take_along_axis(parts, order, 1) + MARKER
    markers = begin[:, None] + np.cumsum(sizes, 1) - sizes
    moved = np.empty_like(markers)
    np.put_along_axis(moved, order, markers + MARKER, 1)
    return markers, moved


def _marked(data: np.ndarray) -> np.ndarray:
    """Places where a marker starts."""
    if len(data) < MARKER:
        return np.zeros(0, np.int64)
    letter = data[1:-1]
    return np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & ((letter == ord("P")) | (letter == ord("S")) | (letter == ord("M"))))


def rearrange(data: np.ndarray, borders: np.ndarray, draws: np.ndarray, rate: int, spm_rate: int) -> dict[str, np.ndarray]:
    """Cut and rearrange the texts between ``borders``; ``draws`` holds four random numbers per text."""
    starts, ends = borders[:-1], borders[1:]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # A token ends where white space follows other characters, and where the text ends.
    token_end = ~space & np.append(space[1:], True)
    token_end[ends[ends > starts] - 1] = True
    stops = np.flatnonzero(token_end) + 1
    before = np.searchsorted(stops, starts, "right")
    n = np.searchsorted(stops, ends, "right") - before
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    at = np.where(cuts > 0, np.append(stops, 0)[before[:, None] + cuts - 1], starts[:, None])

    marks = _marked(data)
    inside = np.searchsorted(borders, marks, "right")
    marks = inside[marks + MARKER <= borders[inside]] - 1
    form = np.where(draws[:, 3] % 100 < spm_rate, "spm", "psm").astype(object)
    plain = (n == 0) | (draws[:, 2] % 100 >= rate)
    plain[marks] = True
    form[plain] = "plain"

    sizes = ends - starts + np.where(plain, 0, 3 * MARKER)
    begin = np.cumsum(sizes) - sizes
    edges = np.column_stack([starts, at, ends])
    order = np.array([ORDERS.get(f, ORDERS["psm"]) for f in form]).reshape(-1, 3)
    markers, moved = _layout(np.diff(edges, axis=1), order, begin)
    moved = np.where(plain[:, None], begin[:, None] + edges[:, :3] - starts[:, None], moved)
    out = np.empty(int(sizes.sum()), np.uint8)
    out[_places(edges[:, :3].ravel(), moved.ravel(), len(data))] = data
    names = np.frombuffer(PREFIX + MIDDLE + SUFFIX, np.uint8).reshape(3, MARKER)
    out[markers[~plain][:, :, None] + np.arange(MARKER)] = names[order[~plain]]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {"n": n, "form": form, "plain": plain, "chars": np.diff(chars[edges], axis=1), "out": out, "sizes": sizes}


def restore(data: np.ndarray, borders: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, as bytes and sizes, of which ``data`` holds the rearranged ones."""
    starts, ends = borders[:-1], borders[1:]
    moved = form != "plain"
    marks = _marked(data)
    marks = marks[moved[np.searchsorted(borders, marks, "right") - 1]].reshape(-1, 3)
    parts = np.diff(np.column_stack([marks, ends[moved]]), axis=1) - MARKER
    order = np.array([ORDERS[f] for f in form[moved]], np.int64).reshape(-1, 3)
    in_text = np.zeros((len(form), 3), np.int64)  # sizes of prefix, middle and suffix
    at = np.repeat(starts[:, None], 3, 1)
    in_text[~moved, 0] = (ends - starts)[~moved]
    at[~moved, 1:] = ends[~moved, None]
    found, places = np.empty_like(parts), np.empty_like(parts)
    np.put_along_axis(found, order, parts, 1)
    np.put_along_axis(places, order, marks + MARKER, 1)
    in_text[moved], at[moved] = found, places
    size = int(in_text.sum())
    begin = np.cumsum(in_text.ravel()) - in_text.ravel()
    return data[_places(begin, at.ravel(), size)], in_text.sum(1)


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Rearrange ``rate`` percent of the texts of ``docs`` (doc_id, text), ``spm_rate`` percent of them suffix first.

    A token is a run of characters with the white space before it. Returns
    doc_id, n (tokens), form, prefix_chars, middle_chars and output, one row
    per row. Form ``psm`` writes prefix, suffix, middle, ``spm`` suffix, prefix,
    middle. ``plain`` is the text as it was, for the other texts, empty ones
    and those that hold a marker already. A null text counts as empty. Choices
    depend on ``seed`` and doc_id alone, so rows that share a doc_id, or have
    none, share them too. Texts are worked on whole, in groups
    of ``group_bytes``; a task needs about 40 times the bytes of a group, or of
    its longest text. Other columns are not looked at.
    """
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), "UTF-8"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.column_stack([batch.column(f"h{i}").to_numpy() for i in range(4)])
            for first, last, data, borders in _groups(batch.column("text"), group_bytes):
                r = rearrange(data, borders, numbers[first:last], rate, spm_rate)
                chars = [pa.array(r["chars"][:, i], pa.int64(), mask=r["plain"]) for i in (0, 1)]
                columns = [batch.column("doc_id")[first:last], pa.array(r["n"]), pa.array(r["form"], pa.string()), *chars]
                yield pa.RecordBatch.from_arrays(
                    [*columns, _strings(r["out"], r["sizes"])], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                )

    return rows.mapInArrow(run, REARRANGED)


def restored(rows: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add ``text`` to rows of ``fill_in_middle``, made from ``output`` and ``form`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array(batch.column("form").to_pylist(), object)
            for first, last, data, borders in _groups(batch.column("output"), group_bytes):
                text = _strings(*restore(data, borders, form[first:last]))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])

    return rows.mapInArrow(run, f"{REARRANGED}, text string")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table rearranged, with digests of each output and of the text restored from it."""
    rows = restored(fill_in_middle(corpus_table(spark, data_dir, "documents")))
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest("output").alias("output_sha256"), digest("text").alias("restored_sha256"),
    )
