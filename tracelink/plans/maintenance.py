"""Jobs that change link state: index upsert, relinking, reconciliation, purge.

The building block is ``link_batch``: given the current feedback and index
and one batch of traces, it upserts the index and runs the four link steps in
order, each seeing the earlier ones. Each step's change set is small (one row
per newly linked feedback_id) and is written before the next step, so
plans do not grow with the number of steps and a lost executor only recomputes
the current step.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.config import DEFAULT_AS_OF, STREAM_BOUNDS, SWEEP_BOUNDS, LinkBounds
from tracelink.operators import relink as R
from tracelink.operators import traces as T
from tracelink.operators.intake import one_per_payload, purge_condition
from tracelink.schemas import FEEDBACK_COLUMNS
from tracelink.session import scratch_path, written
from tracelink.sources import fs
from tracelink.sources.store import FeedbackStore, IndexStore, tag_order, unused_run
from tracelink.sources.tables import TableSet

STEP_NAMES = ["merge_index", "relink_by_trace", "relink_by_tracking", "reconcile_by_trace", "reconcile_by_tracking"]


@dataclass
class BatchResult:
    """What one link batch produced: the new index, all link updates and step timings."""

    index: DataFrame
    batch: DataFrame
    updates: DataFrame
    input_rows: int
    timings_ms: dict[str, int] = field(default_factory=dict)


def _empty_updates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "feedback_id string, link_mode string, link_target_trace_id string, link_match_count int, link_reason string"
    )


def reconcile_steps(
    feedback: DataFrame,
    index: DataFrame,
    as_of: datetime,
    bounds: LinkBounds,
    prior: DataFrame | None = None,
    timings: dict[str, int] | None = None,
) -> DataFrame:
    """The two reconcile passes (trace ID, then tracking ID); returns their updates.

    ``prior`` holds updates already applied earlier in the same run; their
    feedback_ids are no longer unlinked.
    """
    spark = feedback.sparkSession
    done = prior if prior is not None else _empty_updates(spark)
    pending = R.without_updated(R.unlinked(feedback), done)
    t0 = time.perf_counter()
    by_trace = written(R.reconcile_by_trace(pending, index, as_of, bounds))
    t1 = time.perf_counter()
    pending = R.without_updated(pending, by_trace)
    by_tracking = written(R.reconcile_by_tracking(pending, index, as_of, bounds))
    t2 = time.perf_counter()
    if timings is not None:
        timings["reconcile_by_trace"] = int((t1 - t0) * 1000)
        timings["reconcile_by_tracking"] = int((t2 - t1) * 1000)
    return by_trace.unionByName(by_tracking)


def link_batch(
    feedback: DataFrame,
    index: DataFrame,
    traces: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    bounds: LinkBounds = STREAM_BOUNDS,
    by_arrival: bool = False,
) -> BatchResult:
    """Apply one batch of raw traces: upsert the index, relink, reconcile.

    Runs every step even on an empty batch. Returns the new index and the
    union of the four steps' link updates (disjoint feedback_ids).
    """
    spark = feedback.sparkSession
    timings: dict[str, int] = {}
    t0 = time.perf_counter()
    normalized = written(T.normalize_traces(traces, keep_arrival=by_arrival))
    batch = written(T.dedupe_batch(normalized, by_arrival=by_arrival))
    input_rows = normalized.count()
    # The new index stays lazy (old rows minus the batch's traces, plus the
    # batch): each step narrows it to the keys it needs, so a batch never
    # rewrites the whole index.
    new_index = T.upsert_index(index, batch)
    t1 = time.perf_counter()
    timings["merge_index"] = int((t1 - t0) * 1000)

    pending = R.unlinked(feedback)
    by_trace = written(R.relink_by_trace(pending, batch))
    t2 = time.perf_counter()
    timings["relink_by_trace"] = int((t2 - t1) * 1000)
    pending = R.without_updated(pending, by_trace)
    # Keys come from every batch row, not only the row that won its trace_id.
    by_tracking = written(R.relink_by_tracking(pending, normalized, new_index))
    t3 = time.perf_counter()
    timings["relink_by_tracking"] = int((t3 - t2) * 1000)
    done = by_trace.unionByName(by_tracking)
    reconciled = reconcile_steps(feedback, new_index, as_of, bounds, prior=done, timings=timings)
    updates = done.unionByName(reconciled)
    return BatchResult(index=new_index, batch=batch, updates=updates, input_rows=input_rows, timings_ms=timings)


# ---- jobs over a table folder -------------------------------------------------


def index_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the whole trace log as one batch into the index and write the new index."""
    tables = TableSet(spark, data_dir)
    store = IndexStore(spark, store_root or scratch_path(spark, "trace_index"), seed=tables.path("trace_index"))
    store.create_if_absent()
    batch = T.dedupe_batch(T.normalize_traces(tables.traces()))
    run = store.next_run()
    store.write_delta(batch, store.job_tag(run), tag_order(run, 0))
    return store.read()


def relink_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unlinked feedback whose trace_id appears in the trace log, at any age."""
    tables = TableSet(spark, data_dir)
    return R.relink_by_trace(tables.feedback(), T.normalize_traces(tables.traces()))


def relink_by_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unlinked feedback whose tracking_id appears in the trace log, choosing in the whole index."""
    tables = TableSet(spark, data_dir)
    batch = T.dedupe_batch(T.normalize_traces(tables.traces()))
    new_index = T.upsert_index(tables.trace_index(), batch)
    return R.relink_by_tracking(tables.feedback(), T.normalize_traces(tables.traces()), new_index)


def unmatched_backlog(spark: SparkSession, data_dir: str, key_col: str = "trace_id",
                      as_of: datetime = DEFAULT_AS_OF, bounds: LinkBounds = STREAM_BOUNDS) -> DataFrame:
    """The oldest unlinked rows with a key inside the lookback, up to the cap."""
    return R.unmatched_backlog(TableSet(spark, data_dir).feedback(), key_col, as_of, bounds)


def reconcile_by_trace(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       bounds: LinkBounds = STREAM_BOUNDS) -> DataFrame:
    """Link the bounded backlog to the index by trace_id."""
    tables = TableSet(spark, data_dir)
    return R.reconcile_by_trace(tables.feedback(), tables.trace_index(), as_of, bounds)


def reconcile_by_tracking(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          bounds: LinkBounds = STREAM_BOUNDS) -> DataFrame:
    """Link the bounded backlog to the index by tracking_id."""
    tables = TableSet(spark, data_dir)
    return R.reconcile_by_tracking(tables.feedback(), tables.trace_index(), as_of, bounds)


def _feedback_store(spark: SparkSession, tables: TableSet, store_root: str | None, name: str) -> FeedbackStore:
    store = FeedbackStore(spark, store_root or scratch_path(spark, name), seed=tables.path("feedback"))
    store.create_if_absent()
    return store


def reconcile_sweep(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    bounds: LinkBounds = SWEEP_BOUNDS, store_root: str | None = None) -> DataFrame:
    """Late-data backstop: both reconcile passes with wide bounds; writes the link updates.

    Returns the updated feedback table (29 columns); only link columns of
    previously unlinked rows change.
    """
    tables = TableSet(spark, data_dir)
    store = _feedback_store(spark, tables, store_root, "feedback")
    run = store.next_run()
    updates = reconcile_steps(store.unlinked(), tables.trace_index(), as_of, bounds)
    store.write_links(updates, store.job_tag(run), tag_order(run, 0))
    return store.read()


def reconcile_to_fixpoint(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          bounds: LinkBounds = SWEEP_BOUNDS, store_root: str | None = None) -> DataFrame:
    """Repeat the sweep until a pass links nothing; writes each pass and the number of passes.

    The result is the fixed point: old rows that can never match stay in
    every backlog, so with a small cap progress can stop early.
    """
    tables = TableSet(spark, data_dir)
    store = _feedback_store(spark, tables, store_root, "feedback")
    index = tables.trace_index()
    run, passes = store.next_run(), 0
    while True:  # ends, since every pass but the last links rows for good
        updates = written(reconcile_steps(store.unlinked(), index, as_of, bounds))
        passes += 1
        if updates.isEmpty():
            break
        store.write_links(updates, store.job_tag(run, passes), tag_order(run, passes))
    fs.write_text(spark, os.path.join(store.root, f"_passes_{time.time_ns():020d}"), str(passes))
    return store.read()


def link_microbatch(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    bounds: LinkBounds = STREAM_BOUNDS, store_root: str | None = None) -> DataFrame:
    """Apply the whole trace log as one batch; write the new index and the link updates.

    Returns every feedback row with its (possibly) new links.
    """
    from tracelink.streaming.link_stream import LinkState

    tables = TableSet(spark, data_dir)
    root = store_root or scratch_path(spark, "link_state")
    state = LinkState.open(spark, root, feedback_seed=tables.path("feedback"), index_seed=tables.path("trace_index"))
    run = unused_run(spark, state.feedback.root, state.index.root)
    state.apply(tables.traces(), run=run, batch_id=0, as_of=as_of, bounds=bounds, tag=state.feedback.job_tag(run))
    return state.feedback.read()


def _purge_store(spark: SparkSession, data_dir: str, store_root: str | None) -> tuple[TableSet, FeedbackStore]:
    tables = TableSet(spark, data_dir)
    return tables, _feedback_store(spark, tables, store_root, "feedback")


def purge_preview(spark: SparkSession, data_dir: str, retention_days: int | None = None,
                  tracking_id: str | None = None, user_id: str | None = None, pims: str | None = None,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stored rows the purge would delete; writes nothing."""
    cond = purge_condition(retention_days, tracking_id, user_id, pims, as_of)
    return TableSet(spark, data_dir).feedback().where(F.coalesce(cond, F.lit(False)))


def purge_feedback(spark: SparkSession, data_dir: str, retention_days: int | None = None,
                   tracking_id: str | None = None, user_id: str | None = None, pims: str | None = None,
                   as_of: datetime = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Delete rows meeting all given conditions; commit the rest as the table's new snapshot.

    Refuses to run without a condition. Link updates are folded into the new
    snapshot, so purged rows and their links are no longer readable.
    """
    cond = purge_condition(retention_days, tracking_id, user_id, pims, as_of)
    _tables, store = _purge_store(spark, data_dir, store_root)
    remaining = store.read().where(~F.coalesce(cond, F.lit(False))).select(*FEEDBACK_COLUMNS)
    store.replace_all(remaining)
    return store.read()


# Retention applied by the scheduled purge when no other policy is given.
DEFAULT_RETENTION_DAYS = 30


def retention_purge(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Scheduled purge: delete feedback older than the default retention."""
    return purge_feedback(spark, data_dir, retention_days=DEFAULT_RETENTION_DAYS, store_root=store_root)


def retention_purge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the scheduled purge: the rows older than the default retention."""
    return purge_preview(spark, data_dir, retention_days=DEFAULT_RETENTION_DAYS)


RETENTION_PURGE_PREVIEW_SQL = """
SELECT * FROM feedback WHERE ingested_at < TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 30 DAY
"""

RETENTION_PURGE_SQL = """
SELECT * FROM feedback WHERE NOT coalesce(ingested_at < TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 30 DAY, false)
"""


def _apply_sql(table: str, updates: str) -> str:
    """DuckDB text: ``table`` with the link columns of ``updates`` applied by feedback_id."""
    return f"""
SELECT f.* REPLACE (
  CASE WHEN u.feedback_id IS NULL THEN f.link_mode ELSE u.link_mode END AS link_mode,
  CASE WHEN u.feedback_id IS NULL THEN f.link_target_trace_id ELSE u.link_target_trace_id END AS link_target_trace_id,
  CASE WHEN u.feedback_id IS NULL THEN f.link_match_count ELSE u.link_match_count END AS link_match_count,
  CASE WHEN u.feedback_id IS NULL THEN f.link_reason ELSE u.link_reason END AS link_reason)
FROM {table} f LEFT JOIN {updates} u ON f.feedback_id = u.feedback_id"""


def _reconcile_sql(state: str, index: str, hours: int, cap: int, prefix: str) -> str:
    """CTE bodies for both reconcile passes over ``state``; defines {prefix}_u1, {prefix}_s1, {prefix}_u2."""
    from tracelink.operators.relink import backlog_sql

    return f"""
{prefix}_b1 AS ({backlog_sql("trace_id", hours, cap, state)}),
{prefix}_u1 AS (
  SELECT feedback_id, 'trace_id_match' AS link_mode, min(trace_id) AS link_target_trace_id,
         CAST(1 AS INTEGER) AS link_match_count, 'trace_id_verified_reconciled' AS link_reason
  FROM {prefix}_b1 WHERE trace_id IN (SELECT trace_id FROM {index}) GROUP BY feedback_id),
{prefix}_s1 AS ({_apply_sql(state, prefix + "_u1")}),
{prefix}_b2 AS ({backlog_sql("tracking_id", hours, cap, prefix + "_s1")}),
{prefix}_c AS (
  SELECT tracking_id, count(*) AS n,
         arg_max(trace_id, struct_pack(t := coalesce(epoch_us(request_time), -9223372036854775807), id := trace_id)) AS target
  FROM {index} WHERE tracking_id IS NOT NULL GROUP BY tracking_id),
{prefix}_u2 AS (
  SELECT f.feedback_id,
         CASE WHEN c.n = 1 THEN 'tracking_id_exact_match' ELSE 'tracking_id_recent_match' END AS link_mode,
         c.target AS link_target_trace_id, CAST(c.n AS INTEGER) AS link_match_count,
         'tracking_id_match_reconciled' AS link_reason
  FROM (SELECT feedback_id, min(tracking_id) AS tracking_id FROM {prefix}_b2 GROUP BY feedback_id) f
  JOIN {prefix}_c c ON f.tracking_id = c.tracking_id)"""


RECONCILE_SWEEP_SQL = (
    "WITH "
    + _reconcile_sql("feedback", "trace_index", 720, 1_000_000, "r")
    + ",\nr_s2 AS ("
    + _apply_sql("r_s1", "r_u2")
    + ")\nSELECT * FROM r_s2"
)


def _microbatch_sql() -> str:
    from tracelink.operators.relink import _NEW_INDEX_SQL

    return (
        "WITH "
        + _NEW_INDEX_SQL
        + """,
m_u1 AS (
  SELECT feedback_id, 'trace_id_match' AS link_mode, min(trace_id) AS link_target_trace_id,
         CAST(1 AS INTEGER) AS link_match_count, 'trace_id_verified' AS link_reason
  FROM feedback WHERE link_mode = 'no_match' AND trace_id IN (SELECT trace_id FROM nb)
  GROUP BY feedback_id),
m_s1 AS ("""
        + _apply_sql("feedback", "m_u1")
        + """),
m_u2 AS (
  SELECT f.feedback_id,
         CASE WHEN c.n = 1 THEN 'tracking_id_exact_match' ELSE 'tracking_id_recent_match' END AS link_mode,
         c.target AS link_target_trace_id, CAST(c.n AS INTEGER) AS link_match_count, 'tracking_id_match' AS link_reason
  FROM (SELECT feedback_id, min(tracking_id) AS tracking_id FROM m_s1
        WHERE link_mode = 'no_match' AND tracking_id IN (SELECT tracking_id FROM nb WHERE tracking_id IS NOT NULL)
        GROUP BY feedback_id) f
  JOIN cand c ON f.tracking_id = c.tracking_id),
m_s2 AS ("""
        + _apply_sql("m_s1", "m_u2")
        + "),"
        + _reconcile_sql("m_s2", "new_index", 168, 100_000, "r")
        + ",\nr_s2 AS ("
        + _apply_sql("r_s1", "r_u2")
        + ")\nSELECT * FROM r_s2"
    )


LINK_MICROBATCH_SQL = _microbatch_sql()


def feedback_dedupe(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the feedback table with one row per payload hash, after concurrent writers stored a payload twice.

    A linked row is kept before an unlinked one, then the row stored first. Run it while nothing writes to the store.
    """
    store = _feedback_store(spark, TableSet(spark, data_dir), store_root, "feedback")
    store.replace_all(one_per_payload(store.read()))
    return store.read()


FEEDBACK_DEDUPE_SQL = """
SELECT * FROM feedback QUALIFY row_number() OVER (PARTITION BY payload_hash
  ORDER BY link_mode IS NOT DISTINCT FROM 'no_match', ingested_at NULLS FIRST, feedback_id NULLS FIRST) = 1
"""
