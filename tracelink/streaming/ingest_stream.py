"""The ingest job on a request stream.

Each micro-batch runs ``plans.ingest.ingest`` against the feedback store as
left by earlier batches (so duplicates are caught across batches) and with
the limiter admissions of the last window carried in an admissions table
(so budgets carry across batches and restarts). Outcomes, new feedback rows
and admissions are written under the batch's tag; a replay rewrites them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.config import PolicyConfig, RateLimits
from tracelink.plans.ingest import DEPLOYMENT_POLICY, OUTCOME_COLUMNS, ingest
from tracelink.schemas import OUTCOME_SCHEMA
from tracelink.session import materialize, scratch_path
from tracelink.sources import fs
from tracelink.sources.store import FeedbackStore, batch_tag, committed_attempt, write_committed
from tracelink.sources.tables import TableSet
from tracelink.streaming.admissions import AdmissionLog
from tracelink.streaming.link_stream import next_run
from tracelink.streaming.sources import request_stream


def admissions(outcomes: DataFrame) -> DataFrame:
    """Limiter admissions implied by outcomes: (scope_key, key, admitted_at)."""
    parsed = outcomes.where(F.col("outcome") != "parse_failed")
    ip = parsed.where(F.coalesce(F.col("limit_scope"), F.lit("")) != "ip")
    token = ip.where(F.col("token_key").isNotNull() & (F.coalesce(F.col("limit_scope"), F.lit("")) != "token"))
    user = outcomes.where((F.col("outcome") == "accepted") & F.col("user_key").isNotNull())
    return (
        ip.select(F.lit("ip_key").alias("scope_key"), F.col("ip_key").alias("key"), F.col("received_at").alias("admitted_at"))
        .unionByName(token.select(F.lit("token_key").alias("scope_key"), F.col("token_key").alias("key"), F.col("received_at").alias("admitted_at")))
        .unionByName(user.select(F.lit("user_key").alias("scope_key"), F.col("user_key").alias("key"), F.col("received_at").alias("admitted_at")))
    )


class IngestState:
    """Feedback store plus the outcome and admission logs of an ingest stream."""

    def __init__(self, spark: SparkSession, root: str, feedback_seed: str | None = None) -> None:
        self.spark = spark
        self.root = root
        self.feedback = FeedbackStore(spark, os.path.join(root, "feedback"), seed=feedback_seed)
        self.feedback.create_if_absent()

    def outcomes(self) -> DataFrame:
        folder = os.path.join(self.root, "outcomes")
        paths = [committed_attempt(self.spark, os.path.join(folder, t)) for t in fs.list_dirs(self.spark, folder)]
        paths = [p for p in paths if p is not None]
        if not paths:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(*paths)

    def apply(self, batch: DataFrame, tag: str, index: DataFrame | None, policy: PolicyConfig, limits: RateLimits) -> None:
        batch = materialize(batch)
        if batch.isEmpty():
            return
        log = AdmissionLog(self.spark, os.path.join(self.root, "admissions"), limits.window_seconds)
        prior = log.before(batch.agg(F.min("received_at")).first()[0], tag)
        result = ingest(batch, self.feedback.rows(exclude_tag=tag), index, policy, limits, prior_admissions=prior)
        outcomes = materialize(result.outcomes.select(*OUTCOME_COLUMNS))
        write_committed(outcomes, os.path.join(self.root, "outcomes", tag))
        log.write(admissions(outcomes), tag)
        self.feedback.append_rows(result.new_feedback, tag)


def start_ingest_stream(spark: SparkSession, requests: DataFrame, state: IngestState, checkpoint: str,
                        index: Callable[[], DataFrame] | None, policy: PolicyConfig = DEPLOYMENT_POLICY,
                        limits: RateLimits = RateLimits(), available_now: bool = False, trigger_seconds: int = 60):
    """Start the ingest stream over a streaming request DataFrame; returns the StreamingQuery.

    ``index`` is called for every micro-batch, so traces that arrive while the stream runs are seen.
    """
    run = next_run(spark, state.root, checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_tag(run, batch_id), index() if index else None, policy, limits)

    writer = requests.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def ingest_stream(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Ingest the folder's request log as a stream until drained; return every outcome."""
    tables = TableSet(spark, data_dir)
    root = state_root or scratch_path(spark, "ingest_stream")
    state = IngestState(spark, root, feedback_seed=tables.path("feedback"))
    query = start_ingest_stream(spark, request_stream(spark, data_dir, glob="requests.parquet"), state,
                                os.path.join(root, "_checkpoint"), tables.trace_index, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return state.outcomes()
