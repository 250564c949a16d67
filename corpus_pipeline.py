"""From raw documents to training sequences: filter, deduplicate, cut repeats, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.exact import exact_duplicates
from tracelink.llm.near import near_components
from tracelink.llm.packing import pack_documents
from tracelink.llm.quality import score_documents
from tracelink.llm.repeats import cut_repeats
from tracelink.llm.tables import corpus_table, file_bytes, saved


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row with a number of its own, and all its columns in ``doc``, apart from those that a stage adds.

    ``docs`` is read from files, where a row has the same number each time.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def _without(rows: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents of numbered rows whose ``row`` is not in ``dropped``.

    Those are written first, so that Spark knows how few they are and moves the texts only if it must.
    """
    return rows.join(saved(dropped.select("row"), name), "row", "left_anti").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = _numbered(docs)
    scores = score_documents(rows.select("row", "doc.doc_id", "doc.text"), corpus_table(spark, data_dir, "labels"), also=["row"])
    return _without(rows, scores.where("predicted = 0"), "rejected-rows")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, that with the largest doc_id, also where a row is repeated in full."""
    rows = _numbered(docs)
    named = exact_duplicates(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return _without(rows, named.where("NOT kept").select("doc_id.row"), "copied-rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows without doc_id, and rows that share one, are told apart by a hash of
    their text. It is larger than any usual doc_id, so rows with their own
    doc_id stay rather than these.
    """
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND doc_id IS NOT NULL")
    # Written first, so that Spark knows how small it is and need not move the texts for this join.
    shared = saved(shared.select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    by_text = F.xxhash64("doc.text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    own = F.when(F.col("doc_id").isNull() | F.col("shared"), by_text).otherwise(F.col("doc_id"))
    rows = docs.select("doc_id", F.struct("*").alias("doc")).join(shared, "doc_id", "left").select(own.alias("row"), "doc")
    dropped = near_components(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("NOT kept")
    return _without(rows, dropped.select(F.col("doc_id").alias("row")).distinct(), "near-copies")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once from the texts."""
    return cut_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs, file_bytes(None, "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
