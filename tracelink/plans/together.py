"""Jobs that run side by side on one feedback table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.config import DEFAULT_AS_OF
from tracelink.operators.intake import mark_stored
from tracelink.plans.requests import insert_new
from tracelink.session import scratch_path
from tracelink.sources.store import unused_run
from tracelink.sources.tables import TableSet
from tracelink.streaming.link_stream import LinkState


def run_together(spark: SparkSession, jobs: list[Callable[[], object]]) -> None:
    """Run Spark jobs at the same time and wait for all; the first error is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            done.result()


def concurrent_jobs(spark: SparkSession, data_dir: str, state_root: str | None = None, parts: int = 2) -> DataFrame:
    """Ingest the request log in ``parts`` jobs while another links the trace log, all on one feedback table.

    Returns the table when all have ended: earlier rows with their links, and
    the new rows, whose links depend on which job was first and are left out.
    """
    tables = TableSet(spark, data_dir)
    root = state_root or scratch_path(spark, "together")
    state = LinkState.open(spark, root, feedback_seed=tables.path("feedback"), index_seed=tables.path("trace_index"))
    run = unused_run(spark, state.feedback.root, state.index.root)
    requests, index = tables.requests(), state.index.read()

    def insert(part: int) -> Callable[[], object]:
        mine = requests.where(F.pmod("request_seq", F.lit(parts)) == part)
        return lambda: insert_new(mine, state.feedback, index)

    def link() -> None:
        state.apply(tables.traces(), run=run, batch_id=0, as_of=DEFAULT_AS_OF, tag=state.feedback.job_tag(run))

    run_together(spark, [*map(insert, range(parts)), link])
    shown = ["feedback_id", "payload_hash", "link_mode", "link_target_trace_id"]
    rows = mark_stored(state.feedback.read(columns=shown), tables.feedback())
    earlier = lambda name: F.when(F.col("stored"), F.col(name)).alias(name)
    return rows.select(
        "feedback_id", "payload_hash", (~F.col("stored")).alias("is_new"), earlier("link_mode"), earlier("link_target_trace_id")
    )
