"""Relinking unlinked feedback when traces arrive late.

All operators here return *link updates*: one row per feedback_id with the
four link columns. Only rows whose link_mode is ``no_match`` are eligible and
an update applies to every row of its feedback_id. Links are final: a linked
row is never changed again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink.config import LinkBounds
from tracelink.functions.keys import as_of_literal, link_mode_for_count, minus_seconds
from tracelink.operators.backlog import oldest_rows
from tracelink.operators.traces import tracking_candidates
from tracelink.schemas import LINK_COLUMNS
from tracelink.session import written

UPDATE_COLUMNS = ["feedback_id"] + LINK_COLUMNS


def unlinked(feedback: DataFrame) -> DataFrame:
    """Rows still eligible for linking."""
    return feedback.where(F.col("link_mode") == F.lit("no_match"))


def _one_per_id(rows: DataFrame, key: str) -> DataFrame:
    # Repeats of one feedback_id carry the same payload; take one key deterministically.
    return rows.groupBy("feedback_id").agg(F.min(key).alias(key))


def _written_keys(rows: DataFrame, key: str) -> DataFrame:
    """``_one_per_id``, written first: few rows of known size, by which Spark filters the index where it is read."""
    return written(_one_per_id(rows, key))


def _trace_updates(ids: DataFrame, reason: str) -> DataFrame:
    return ids.select(
        "feedback_id",
        F.lit("trace_id_match").alias("link_mode"),
        F.col("trace_id").alias("link_target_trace_id"),
        F.lit(1).cast("int").alias("link_match_count"),
        F.lit(reason).alias("link_reason"),
    )


def _tracking_updates(ids: DataFrame, index: DataFrame, reason: str) -> DataFrame:
    cands = tracking_candidates(index, wanted=ids.select("tracking_id"))
    joined = ids.join(cands, "tracking_id", "inner")
    return joined.select(
        "feedback_id",
        link_mode_for_count(F.col("match_count")).alias("link_mode"),
        F.col("latest_trace_id").alias("link_target_trace_id"),
        F.col("match_count").cast("int").alias("link_match_count"),
        F.lit(reason).alias("link_reason"),
    )


def relink_by_trace(feedback: DataFrame, batch: DataFrame) -> DataFrame:
    """Unlinked feedback whose trace_id is a (non-NULL) trace_id of the batch, at any age."""
    batch_ids = batch.select("trace_id").where(F.col("trace_id").isNotNull()).distinct()
    rows = unlinked(feedback).select("feedback_id", "trace_id").join(batch_ids, "trace_id", "left_semi")
    return _trace_updates(_one_per_id(rows, "trace_id"), "trace_id_verified")


def relink_by_tracking(feedback: DataFrame, batch_keys: DataFrame, index: DataFrame) -> DataFrame:
    """Unlinked feedback whose tracking_id is a key of the batch.

    Count and winner come from the whole ``index`` (already upserted with the
    batch), not from the batch alone.
    """
    keys = batch_keys.select("tracking_id").where(F.col("tracking_id").isNotNull()).distinct()
    rows = unlinked(feedback).select("feedback_id", "tracking_id").join(keys, "tracking_id", "left_semi")
    return _tracking_updates(_written_keys(rows, "tracking_id"), index, "tracking_id_match")


def unmatched_backlog(
    feedback: DataFrame, key_col: str, as_of: datetime, bounds: LinkBounds
) -> DataFrame:
    """The oldest ``bounds.max_rows`` unlinked rows with a non-NULL key inside the lookback.

    Ordered by (ingested_at, feedback_id); the cutoff instant itself is
    included. The cap applies before any matching, so rows that can never
    match still use it up.
    """
    cutoff = minus_seconds(as_of_literal(as_of), bounds.lookback_hours * 3600)
    rows = unlinked(feedback).where(F.col(key_col).isNotNull() & (F.col("ingested_at") >= cutoff))
    rows = rows.select("feedback_id", "ingested_at", "trace_id", "tracking_id")
    return oldest_rows(rows, "ingested_at", "feedback_id", bounds.max_rows).select(
        "position", "feedback_id", "ingested_at", "trace_id", "tracking_id"
    )


def reconcile_by_trace(feedback: DataFrame, index: DataFrame, as_of: datetime, bounds: LinkBounds) -> DataFrame:
    """Link the bounded backlog to the index by exact trace_id."""
    backlog = unmatched_backlog(feedback, "trace_id", as_of, bounds)
    rows = _written_keys(backlog, "trace_id")
    known = index.select("trace_id").join(rows.select("trace_id"), "trace_id", "left_semi").distinct()
    return _trace_updates(rows.join(known, "trace_id", "left_semi"), "trace_id_verified_reconciled")


def reconcile_by_tracking(feedback: DataFrame, index: DataFrame, as_of: datetime, bounds: LinkBounds) -> DataFrame:
    """Link the bounded backlog to the index by exact tracking_id."""
    backlog = unmatched_backlog(feedback, "tracking_id", as_of, bounds)
    ids = _written_keys(backlog, "tracking_id")
    return _tracking_updates(ids, index, "tracking_id_match_reconciled")


def apply_link_updates(feedback: DataFrame, updates: DataFrame) -> DataFrame:
    """Feedback with each update applied to every row of its feedback_id; other rows unchanged."""
    upd = updates.select(
        F.col("feedback_id").alias("_u_id"),
        *[F.col(c).alias(f"_u_{c}") for c in LINK_COLUMNS],
    )
    joined = feedback.join(upd, feedback["feedback_id"] == upd["_u_id"], "left")
    hit = F.col("_u_id").isNotNull()
    cols = []
    for c in feedback.columns:
        if c in LINK_COLUMNS:
            cols.append(F.when(hit, F.col(f"_u_{c}")).otherwise(feedback[c]).alias(c))
        else:
            cols.append(feedback[c])
    return joined.select(*cols)


def without_updated(pending: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop rows whose feedback_id already received an update."""
    return pending.join(updates.select("feedback_id"), "feedback_id", "left_anti")


RELINK_BY_TRACE_SQL = """
SELECT feedback_id, 'trace_id_match' AS link_mode, min(trace_id) AS link_target_trace_id,
       CAST(1 AS INTEGER) AS link_match_count, 'trace_id_verified' AS link_reason
FROM feedback
WHERE link_mode = 'no_match' AND trace_id IN (SELECT trace_id FROM traces WHERE trace_id IS NOT NULL)
GROUP BY feedback_id
"""

_NEW_INDEX_SQL = """
nb AS (
  SELECT trace_id, coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS tracking_id, request_time
  FROM traces WHERE trace_id IS NOT NULL
), nd AS (
  SELECT trace_id, tracking_id, request_time FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id
      ORDER BY request_time DESC NULLS LAST, tracking_id DESC NULLS LAST) AS rn FROM nb) WHERE rn = 1
), new_index AS (
  SELECT trace_id, tracking_id, request_time FROM trace_index WHERE trace_id NOT IN (SELECT trace_id FROM nd)
  UNION ALL SELECT trace_id, tracking_id, request_time FROM nd
), cand AS (
  SELECT tracking_id, count(*) AS n,
         arg_max(trace_id, struct_pack(t := coalesce(epoch_us(request_time), -9223372036854775807), id := trace_id)) AS target
  FROM new_index WHERE tracking_id IS NOT NULL GROUP BY tracking_id
)"""

RELINK_BY_TRACKING_SQL = "WITH " + _NEW_INDEX_SQL + """
SELECT f.feedback_id,
       CASE WHEN c.n = 1 THEN 'tracking_id_exact_match' ELSE 'tracking_id_recent_match' END AS link_mode,
       c.target AS link_target_trace_id, CAST(c.n AS INTEGER) AS link_match_count, 'tracking_id_match' AS link_reason
FROM (SELECT feedback_id, min(tracking_id) AS tracking_id FROM feedback
      WHERE link_mode = 'no_match' AND tracking_id IN (SELECT tracking_id FROM nb WHERE tracking_id IS NOT NULL)
      GROUP BY feedback_id) f
JOIN cand c ON f.tracking_id = c.tracking_id
"""


def backlog_sql(key_col: str, lookback_hours: int, max_rows: int, table: str = "feedback") -> str:
    """DuckDB text of the bounded backlog (position, feedback_id, ingested_at, trace_id, tracking_id)."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY ingested_at, feedback_id) AS INTEGER) AS position,
       feedback_id, ingested_at, trace_id, tracking_id FROM (
  SELECT feedback_id, ingested_at, trace_id, tracking_id FROM {table}
  WHERE link_mode = 'no_match' AND {key_col} IS NOT NULL
    AND ingested_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL {lookback_hours} HOUR
  ORDER BY ingested_at, feedback_id LIMIT {max_rows})
"""


UNMATCHED_BACKLOG_SQL = backlog_sql("trace_id", 168, 100000)

RECONCILE_BY_TRACE_SQL = "WITH b AS (" + backlog_sql("trace_id", 168, 100000) + """)
SELECT feedback_id, 'trace_id_match' AS link_mode, min(trace_id) AS link_target_trace_id,
       CAST(1 AS INTEGER) AS link_match_count, 'trace_id_verified_reconciled' AS link_reason
FROM b WHERE trace_id IN (SELECT trace_id FROM trace_index) GROUP BY feedback_id
"""

RECONCILE_BY_TRACKING_SQL = "WITH b AS (" + backlog_sql("tracking_id", 168, 100000) + """),
cand AS (
  SELECT tracking_id, count(*) AS n,
         arg_max(trace_id, struct_pack(t := coalesce(epoch_us(request_time), -9223372036854775807), id := trace_id)) AS target
  FROM trace_index WHERE tracking_id IS NOT NULL GROUP BY tracking_id
)
SELECT f.feedback_id,
       CASE WHEN c.n = 1 THEN 'tracking_id_exact_match' ELSE 'tracking_id_recent_match' END AS link_mode,
       c.target AS link_target_trace_id, CAST(c.n AS INTEGER) AS link_match_count,
       'tracking_id_match_reconciled' AS link_reason
FROM (SELECT feedback_id, min(tracking_id) AS tracking_id FROM b GROUP BY feedback_id) f
JOIN cand c ON f.tracking_id = c.tracking_id
"""

TRACKING_CANDIDATES_SQL = """
WITH cand AS (
  SELECT tracking_id, count(*) AS match_count,
         arg_max(trace_id, struct_pack(t := coalesce(epoch_us(request_time), -9223372036854775807), id := trace_id)) AS latest_trace_id
  FROM trace_index WHERE tracking_id IS NOT NULL GROUP BY tracking_id
)
SELECT * FROM cand WHERE tracking_id IN
  (SELECT tracking_id FROM feedback WHERE link_mode = 'no_match' AND tracking_id IS NOT NULL)
"""
