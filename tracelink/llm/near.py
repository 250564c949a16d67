"""Near duplicates by MinHash with odd sketches.

A document is the set of its five-word shingles. Groups of its MinHash samples
form band keys, and documents that share a key with others are candidates. For
those, many more samples are folded into a bitmap that keeps, per bit, the
parity of the samples that fall on it: the differing samples of two documents
are what is left in the XOR of their bitmaps, so its population count tells
high similarities apart closely. Candidates that pass are confirmed on the
full shingle sets.

Pairs are not expanded within a group of copies. Each document is compared
first with the most similar first document of its groups. Only where a band
group still falls into several components are documents of different
components compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.components import components
from tracelink.llm.tables import corpus_table, in_small_batches, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, BAND_SAMPLES = 40, 5
SKETCH_SAMPLES, SKETCH_BITS = 1024, 2048
#: How far an estimate from the sketches may lie below the asked similarity; over four standard errors.
MARGIN = 0.065
BLOCK = 2000

_FACTORS = np.random.default_rng(20240517).integers(1, 2**63, SKETCH_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.arange(SKETCH_SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle, one without words has none.

    Words are split at ASCII white space, and A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n, joined = len(words) - size + 1, np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        joined = _mix(joined + hashes[k : k + n])
    return np.unique(joined)


def min_hashes(values: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash samples, taken in slices so that a long document needs little memory."""
    least = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 256):
        np.minimum(least, (values[at : at + 256, None] * _FACTORS[:count]).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        keys = _mix(keys + samples[k::BAND_SAMPLES])
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, as 64-bit integers."""
    at = _mix(samples + _PLACES) % np.uint64(SKETCH_BITS)
    odd = np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """The XOR population count that two sketches of this similarity have on average."""
    apart = 2 * SKETCH_SAMPLES * (1 - similarity)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** apart)))


def similar_enough(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the sets' intersection is at least ``similarity`` of their union, without rounding for whole percents."""
    if min(len(a), len(b)) * 100 < round(100 * similarity) * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= round(100 * similarity) * (len(a) + len(b) - shared)


def _band_keys(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, 128 bits that name the shingle set, and the band keys of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                sizes.append(len(found))
                names.append(np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64))
                bands.append(band_keys(min_hashes(found, BANDS * BAND_SAMPLES)) if len(found) else [])
            a, b = np.array(names, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(a),
                    pa.array(b),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _sketches(texts: DataFrame) -> DataFrame:
    """The odd sketch of each row of ``texts`` (doc_id, text), with the ID as ``node``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = [odd_sketch(min_hashes(shingles(t), SKETCH_SAMPLES)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(odd, pa.list_(pa.int64()))], ["node", "odd"])

    return texts.select("doc_id", "text").mapInArrow(run, "node long, odd array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_set = None, None
        for batch in batches:
            kept = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b")))
            for a, b, text_a, text_b in rows:
                if last != (a, len(text_a)):
                    last, first_set = (a, len(text_a)), shingles(text_a)
                if similar_enough(first_set, shingles(text_b), similarity):
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*kept) if kept else ([], []))], ["a", "b"])

    sides = [texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    return saved(
        pairs.select("a", "b").join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"),
        "confirmed-links",
    )


def _across(members: DataFrame, most_bits: int) -> DataFrame:
    """Candidate pairs of different components within the band groups of ``members`` (key, n, node, component, odd, bands).

    Groups are cut into blocks, and each task compares two blocks. A pair that
    shares several band keys comes from the group of the first one only.
    """

    def compare(group: pa.Table) -> pa.Table:
        node, part, side = (group.column(c).to_numpy() for c in ("node", "component", "side"))
        odd = np.array(group.column("odd").to_pylist(), np.int64).reshape(len(node), -1).view(np.uint64)
        bands, key = np.array(group.column("bands").to_pylist(), np.int64), group.column("key")[0].as_py()
        found = [np.empty((0, 2), np.int64)]
        whole = side.min() == side.max()
        for i in range(len(node)):
            rest = slice(i + 1, None)
            near = np.bitwise_count(odd[rest] ^ odd[i]).sum(axis=1) <= most_bits
            near &= (part[rest] != part[i]) & (whole | (side[rest] != side[i]))
            shared = bands[rest][near] == bands[i]
            other = node[rest][near][bands[i][shared.argmax(axis=1)] == key]
            found.append(np.stack([np.minimum(other, node[i]), np.maximum(other, node[i])], axis=1))
        a, b = np.concatenate(found).T
        return pa.table({"a": a, "b": b})

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = members.withColumn("blocks", blocks).withColumn("side", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select(
        "key", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "node", "component", "odd", "bands"
    )
    return spread.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def near_components(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents are linked when the intersection of their shingle sets is at
    least ``similarity`` of the union; a component is named by its smallest
    doc_id, which stays. Texts without words are linked with nothing. Rows
    that share a doc_id count as one document. Rows without doc_id are linked
    with nothing, have no component and stay.
    """
    most_bits = most_differing_bits(similarity - MARGIN)
    rows = saved(_band_keys(in_small_batches(docs)), "band-keys")
    named = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    firsts = named.join(classes, ["set_a", "set_b"]).where("doc_id = node").dropDuplicates(["set_a", "set_b"])
    firsts = saved(firsts.select("node", "bands"), "first-documents")

    # Documents that share a band key with others, and the first document of each key.
    keys = firsts.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(keys.join(shared, "key"), "band-groups")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = saved(docs.select("doc_id", "text").join(wanted, "doc_id").where("text IS NOT NULL"), "candidate-texts")
    odd = saved(_sketches(texts), "sketches")
    bits = F.aggregate(F.zip_with("odd_a", "odd_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    pairs = members.where("node != a").select("a", F.col("node").alias("b")).distinct()
    pairs = (
        pairs.join(odd.select(F.col("node").alias("a"), F.col("odd").alias("odd_a")), "a")
        .join(odd.select(F.col("node").alias("b"), F.col("odd").alias("odd_b")), "b")
        .select("a", "b", bits.alias("bits"))
        .where(F.col("bits") <= most_bits)
    )
    pairs = saved(pairs, "candidates")

    best = pairs.groupBy("b").agg(F.min_by("a", F.struct("bits", "a")).alias("a"))
    links = _confirmed(best, texts, similarity)

    def labelled(frame: DataFrame, node: str, label: str) -> DataFrame:
        parts = components(links).select(F.col("node").alias(node), F.col("component").alias(label))
        return frame.join(parts, node, "left").withColumn(label, F.coalesce(label, node))

    parts = saved(labelled(odd, "node", "component"), "components")
    of = lambda k: parts.select(F.col("node").alias(k), F.col("component").alias(f"part_{k}"))
    rest = pairs.join(best, ["a", "b"], "left_anti").join(of("a"), "a").join(of("b"), "b").where("part_a != part_b")
    links = links.unionByName(_confirmed(rest, texts, similarity))

    # Groups that still fall apart may hold links between documents other than their first.
    parts = saved(labelled(odd, "node", "component"), "components")
    placed = members.select("key", "n", "node").join(parts, "node")
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high AND high IS NOT NULL")
    open_groups = placed.where("n > 2").join(split.select("key"), "key")
    across = _across(open_groups.join(firsts, "node"), most_bits).join(pairs, ["a", "b"], "left_anti")
    links = links.unionByName(_confirmed(across, texts, similarity))

    same_id = named.join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = components(links.unionByName(same_id)).select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_components(corpus_table(spark, data_dir, "documents"))
