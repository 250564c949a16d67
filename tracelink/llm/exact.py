"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Blocks that occur
more than once are sorted and numbered, so equal blocks share one integer name
and different blocks never do. Adjacent pairs of names are then named the same
way until each document has a single name. Names stand for contents, not for
hashes of them, so two documents share a name only if their texts are equal.

A block that occurs once settles its document at once: no other text can be
equal to it. Only the remaining documents take part in later levels, which
move a few integers per document and no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table, saved

BLOCK_BYTES = 4096


def _named(values: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Number the distinct rows of ``columns`` that occur at least twice, in sorted order."""
    repeated = values.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*columns)
    ordered = repeated.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return saved(ordered.withColumn("name", F.monotonically_increasing_id()), label)


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, digest, level, name) of each document whose text may occur twice.

    ``docs`` has doc_id and a non-null binary ``body``. Two rows have the same
    (level, name) exactly if their bodies are equal; a row left out is unique.
    ``digest`` only tells rows with a repeated doc_id apart.
    """
    count = F.greatest(F.lit(1), F.ceil(F.length("body") / F.lit(block_bytes))).cast("int")
    blocks = docs.select(
        "doc_id",
        F.xxhash64("body").alias("digest"),
        count.alias("blocks"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), count - 1),
                lambda i: F.substring(F.col("body"), i * F.lit(block_bytes) + F.lit(1), F.lit(block_bytes)),
            )
        ).alias("place", "block"),
    )
    names = _named(blocks, ["block"], "block-names")
    level = saved(
        blocks.join(names, "block").select("doc_id", "digest", "blocks", "place", "name"), "named-blocks"
    )
    longest = level.agg(F.max("blocks")).first()[0] or 1
    done = level.where("blocks = 1").select("doc_id", "digest", F.lit(0).alias("level"), "name").distinct()
    level = level.where("blocks > 1")
    depth = 0
    while longest > 1:
        depth += 1
        even = F.col("place") % 2 == 0
        pairs = level.groupBy("doc_id", "digest", "blocks", F.floor(F.col("place") / 2).cast("int").alias("pair")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.max(F.when(~even, F.col("name"))).alias("right"),
            F.max("place").alias("last"),
        )
        # A pair without its left or right name holds a block that occurs once;
        # only the last block of an odd count has no partner by right.
        alone = (F.col("blocks") % 2 == 1) & (F.col("last") == F.col("blocks") - 1) & (F.col("last") % 2 == 0)
        pairs = saved(
            pairs.where(F.col("left").isNotNull() & (F.col("right").isNotNull() | alone)).select(
                "doc_id",
                "digest",
                F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
                F.col("pair").alias("place"),
                "left",
                F.coalesce("right", F.lit(-1)).alias("right"),
            ),
            "name-pairs",
        )
        # Repeated rows of one document are one row here and must still count as equal to themselves.
        names = pairs.select("left", "right").distinct().repartitionByRange("left", "right")
        names = saved(
            names.sortWithinPartitions("left", "right").withColumn("name", F.monotonically_increasing_id()),
            "pair-names",
        )
        level = pairs.join(names, ["left", "right"]).select("doc_id", "digest", "blocks", "place", "name")
        done = done.unionByName(
            level.where("blocks = 1").select("doc_id", "digest", F.lit(depth).alias("level"), "name")
        )
        level = level.where("blocks > 1")
        longest = (longest + 1) // 2
    return done


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by equal text; the largest doc_id of a group stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    A null text counts as empty. Rows that repeat both doc_id and text count
    in group_size and are marked alike. A row without doc_id stays only if
    no row of its group has one. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("body"))
    names = text_names(rows, block_bytes).withColumnRenamed("doc_id", "named_id").withColumnRenamed("digest", "named_digest")
    rows = rows.select("doc_id", F.xxhash64("body").alias("digest"), F.sha2("body", 256).alias("text_sha256"))
    marked = rows.join(
        names, F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("digest") == F.col("named_digest")), "left"
    ).select("doc_id", "text_sha256", "level", "name")
    marked = saved(marked, "text-identities")
    groups = marked.where("name IS NOT NULL").groupBy("level", "name").agg(
        F.max("doc_id").alias("group_keep"), F.count(F.lit(1)).alias("n")
    )
    grouped = marked.join(groups, ["level", "name"], "left")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("group_keep"))
    return grouped.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the documents table: one row per document, dropped ones too."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
