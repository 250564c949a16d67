"""Trace-side and linking jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.operators import link as link_ops
from tracelink.operators import traces as trace_ops
from tracelink.sources.tables import TableSet


def link_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored links against those that the index gives once the whole trace log is in it."""
    tables = TableSet(spark, data_dir)
    batch = trace_ops.dedupe_batch(trace_ops.normalize_traces(tables.traces()))
    return link_ops.link_drift(tables.feedback(), trace_ops.upsert_index(tables.trace_index(), batch))


def tracking_key_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trace row with the tracking key taken from its first source that has one."""
    return trace_ops.extract_tracking_keys(TableSet(spark, data_dir).traces())


def trace_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows in index shape, rows without trace_id dropped."""
    return trace_ops.normalize_traces(TableSet(spark, data_dir).traces())


def distinct_tracking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracking keys carried by the trace log taken as one batch."""
    return trace_ops.distinct_tracking_keys(TableSet(spark, data_dir).traces())


def tracking_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trace rows per tags['tracking_id']."""
    return trace_ops.tracking_match_count(TableSet(spark, data_dir).traces())


def latest_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent indexed trace per tracking ID."""
    return trace_ops.latest_trace(TableSet(spark, data_dir).trace_index())


def tracking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and latest trace for each tracking ID that unlinked feedback wants."""
    tables = TableSet(spark, data_dir)
    wanted = (
        tables.feedback()
        .where((F.col("link_mode") == "no_match") & F.col("tracking_id").isNotNull())
        .select("tracking_id")
    )
    return trace_ops.tracking_candidates(tables.trace_index(), wanted=wanted).select(
        "tracking_id", "match_count", "latest_trace_id"
    )


def tracking_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of traces per tracking ID in the index."""
    return trace_ops.trace_fanout(TableSet(spark, data_dir).trace_index())


def key_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows whose tracking-key sources disagree."""
    return trace_ops.key_source_conflicts(TableSet(spark, data_dir).traces())


def trace_rewrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traces written more than once with different content."""
    tables = TableSet(spark, data_dir)
    return trace_ops.trace_rewrite_audit(tables.traces(), tables.trace_index())


def link_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: link every stored feedback row to a trace through the index."""
    tables = TableSet(spark, data_dir)
    return link_ops.link_feedback(tables.feedback(), tables.trace_index())


def link_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback rows per link mode as the cascade assigns them."""
    return link_ops.link_mode_counts(link_cascade(spark, data_dir))
