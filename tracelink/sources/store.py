"""Versioned stores for the two tables the jobs change: feedback and the trace index.

Plain Parquet has no MERGE, so changes are written as new folders and the
current state is resolved on read:

* ``FeedbackStore``: ``rows/<tag>`` holds appended feedback rows and
  ``links/<tag>`` link updates (one row per feedback_id). Because links are
  final, the current table is the rows with the newest update per
  feedback_id applied.
* ``IndexStore``: ``delta/<tag>`` holds one upserted row per trace_id and
  batch; the current index is the base rows of traces never upserted plus the
  winning delta row of every other trace.

A write goes to a new attempt folder ``<tag>/attempt=<id>`` and is then
committed by a marker file ``<tag>/_commit_<time>_<id>``; readers take the
newest committed attempt of each tag. Replaying a batch after a failure
commits a new attempt of the same tag instead of adding a copy, and nothing
is overwritten or deleted. Reads can exclude the tag being (re)written.
Tags sort by (run, batch).

Several jobs may write at the same time. Each job run has a tag of its own, so
none hides the rows of another. Jobs that run side by side can store the same
payload; readers then keep the row received first.

A purge or compaction writes the whole current state into the next
``snapshot=<n>`` folder and only then marks it committed; readers use the
newest committed snapshot, so older data is no longer readable through the
store. Nothing is ever deleted by the store.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.schemas import FEEDBACK_COLUMNS, FEEDBACK_SCHEMA, INDEX_SCHEMA, LINK_COLUMNS
from tracelink.sources import fs
from tracelink.sources.tables import conform

_COMMIT = "_COMMITTED"


def write_committed(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder`` and commit it; returns the attempt path."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex[:16]
    path = os.path.join(folder, f"attempt={attempt}")
    df.write.mode("errorifexists").parquet(path)
    fs.write_text(spark, os.path.join(folder, f"_commit_{time.time_ns():020d}_{attempt}"), attempt)
    return path


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed attempt under ``folder``, or None."""
    marks = [n for n in fs.list_files(spark, folder) if n.startswith("_commit_")]
    if not marks:
        return None
    attempt = marks[-1].rsplit("_", 1)[1]
    return os.path.join(folder, f"attempt={attempt}")


def batch_tag(run: int, batch_id: int) -> str:
    """Sortable folder name of one write: run and batch number."""
    return f"r{run:05d}-b{batch_id:012d}"


def unused_run(spark: SparkSession, *roots: str) -> int:
    """A run number above that of every write below the store folders ``roots``.

    Each job run takes its own number, so that it adds to what earlier runs
    stored; a number is used again only to replay the same batch.
    """
    runs = [-1]
    for root in roots:
        for snap in fs.list_dirs(spark, root):
            for kind in ("rows", "links", "delta") if snap.startswith("snapshot=") else ():
                tags = fs.list_dirs(spark, os.path.join(root, snap, kind))
                runs += [int(t[1:].split("-b")[0]) for t in tags if t.startswith("r") and "-b" in t]
    return max(runs) + 1


def tag_order(run: int, batch_id: int) -> int:
    return run * 10**12 + batch_id


def _writer(tag: str) -> str:
    """The job run or stream that wrote a tag: the tag without its batch number."""
    run, _, rest = tag.partition("-b")
    return run + rest[12:]


@dataclass
class _Versioned:
    spark: SparkSession
    root: str
    seed: str | None = None

    def snapshot(self) -> int:
        committed = [
            int(name.split("=")[1])
            for name in fs.list_dirs(self.spark, self.root)
            if name.startswith("snapshot=") and fs.exists(self.spark, os.path.join(self.root, name, _COMMIT))
        ]
        return max(committed, default=0)

    def _snap_dir(self, n: int | None = None) -> str:
        return os.path.join(self.root, f"snapshot={self.snapshot() if n is None else n:06d}")

    def _tags(self, kind: str, exclude: str | None) -> dict[str, str]:
        """The newest committed attempt of every tag."""
        folder = os.path.join(self._snap_dir(), kind)
        found = {t: committed_attempt(self.spark, os.path.join(folder, t)) for t in fs.list_dirs(self.spark, folder) if t != exclude}
        return {t: path for t, path in found.items() if path is not None}

    def _base(self, kind: str) -> list[str]:
        """What the appended rows add to: the seed table, or the last snapshot."""
        if self.snapshot() == 0:
            return [self.seed] if self.seed else []
        return [self._tags(kind, None)["base"]]

    def _read_many(self, paths: list[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.parquet(*paths), schema)

    def _write(self, df: DataFrame, kind: str, tag: str) -> str:
        return write_committed(df, os.path.join(self._snap_dir(), kind, tag))

    def _commit_new_snapshot(self, df: DataFrame, kind: str) -> int:
        nxt = self.snapshot() + 1
        write_committed(df, os.path.join(self._snap_dir(nxt), kind, "base"))
        fs.write_text(self.spark, os.path.join(self._snap_dir(nxt), _COMMIT), str(nxt))
        return nxt

    def create_if_absent(self) -> None:
        fs.mkdirs(self.spark, self._snap_dir())

    def next_run(self) -> int:
        """A number above that of every run that has written to this store."""
        return unused_run(self.spark, self.root)

    def job_tag(self, run: int | None = None, batch_id: int = 0) -> str:
        """A tag that no other job uses, also if both start at the same time."""
        return f"{batch_tag(self.next_run() if run is None else run, batch_id)}-{uuid.uuid4().hex[:12]}"


class FeedbackStore(_Versioned):
    """The feedback table: appended rows plus final link updates."""

    def rows(self, exclude_tag: str | None = None, columns: list[str] = FEEDBACK_COLUMNS) -> DataFrame:
        """The rows as they were stored, without link updates.

        Name the ``columns`` that are used: where several writers stored rows, all named ones are moved.
        """
        added = {tag: path for tag, path in self._tags("rows", exclude_tag).items() if tag != "base"}
        if len(set(map(_writer, added))) < 2:  # one writer looks up what it has stored
            return self._read_many([*self._base("rows"), *added.values()], FEEDBACK_SCHEMA).select(*columns)
        # Writers that ran side by side may have stored the same payload.
        first = F.min(F.struct("ingested_at", F.struct(*columns).alias("row"))).alias("first")
        new = self._read_many(list(added.values()), FEEDBACK_SCHEMA).groupBy("payload_hash").agg(first).select("first.row.*")
        return self._read_many(self._base("rows"), FEEDBACK_SCHEMA).select(*columns).unionByName(new)

    def links(self, exclude_tag: str | None = None) -> DataFrame:
        schema = "feedback_id string, link_mode string, link_target_trace_id string, link_match_count int, link_reason string, _order long"
        return self._read_many(list(self._tags("links", exclude_tag).values()), schema)

    def read(self, exclude_tag: str | None = None, columns: list[str] = FEEDBACK_COLUMNS) -> DataFrame:
        """The current feedback table: all 29 columns, or those of ``columns``, feedback_id among them."""
        from tracelink.operators.relink import apply_link_updates

        if not self._tags("links", exclude_tag):
            return self.rows(exclude_tag, columns)
        links = self.links(exclude_tag)
        # Links are final, so an ID normally has one update; after a purge and
        # re-ingest the newest wins. Arg-max by write order, aggregated partially.
        latest = links.groupBy("feedback_id").agg(F.max(F.struct("_order", *LINK_COLUMNS)).alias("u")).select(
            "feedback_id", *[F.col(f"u.{c}").alias(c) for c in LINK_COLUMNS]
        )
        return apply_link_updates(self.rows(exclude_tag, columns), latest)

    def unlinked(self, exclude_tag: str | None = None) -> DataFrame:
        """The rows that no link has been found for; links are final, so linked rows are skipped at the scan."""
        rows = self.rows(exclude_tag).where(F.col("link_mode") == "no_match")
        return rows.join(self.links(exclude_tag).select("feedback_id").distinct(), "feedback_id", "left_anti").select(*FEEDBACK_COLUMNS)

    def append_rows(self, df: DataFrame, tag: str) -> str:
        return self._write(df.select(*FEEDBACK_COLUMNS), "rows", tag)

    def write_links(self, updates: DataFrame, tag: str, order: int) -> str:
        return self._write(updates.select("feedback_id", *LINK_COLUMNS).withColumn("_order", F.lit(order).cast("long")), "links", tag)

    def replace_all(self, df: DataFrame) -> int:
        """Commit ``df`` as the whole table in a new snapshot (used by purge)."""
        return self._commit_new_snapshot(df.select(*FEEDBACK_COLUMNS), "rows")

    def compact(self) -> int:
        """Fold appended rows and link updates into a new snapshot; run it while nothing writes to the store."""
        return self.replace_all(self.read())


class IndexStore(_Versioned):
    """The trace index: base rows plus per-batch upserts."""

    _DELTA = "trace_id string, tracking_id string, request_time timestamp, arrived_at timestamp, _order long"

    def base(self) -> DataFrame:
        return self._read_many(self._base("rows"), INDEX_SCHEMA)

    def deltas(self, exclude_tag: str | None = None) -> DataFrame:
        return self._read_many(list(self._tags("delta", exclude_tag).values()), self._DELTA)

    def read(self, exclude_tag: str | None = None, by_arrival: bool = False) -> DataFrame:
        """Current index. Later batches win, or with ``by_arrival`` the latest arrival wins."""
        deltas = self.deltas(exclude_tag)
        if not self._tags("delta", exclude_tag):
            return self.base()
        if by_arrival:
            key = F.struct("arrived_at", "request_time", "tracking_id", "_order")
        else:
            key = F.struct("_order", "request_time", "tracking_id")
        best = deltas.groupBy("trace_id").agg(F.max(F.struct(key.alias("k"), "tracking_id", "request_time")).alias("b"))
        winners = best.select("trace_id", F.col("b.tracking_id").alias("tracking_id"), F.col("b.request_time").alias("request_time"))
        kept = self.base().join(winners.select("trace_id"), "trace_id", "left_anti")
        return kept.unionByName(winners)

    def write_delta(self, batch: DataFrame, tag: str, order: int) -> str:
        arrived = F.col("arrived_at") if "arrived_at" in batch.columns else F.lit(None).cast("timestamp")
        out = batch.select("trace_id", "tracking_id", "request_time", arrived.alias("arrived_at"), F.lit(order).cast("long").alias("_order"))
        return self._write(out, "delta", tag)

    def compact(self, by_arrival: bool = False) -> int:
        """Fold the deltas into a new snapshot; run it while nothing writes to the store."""
        return self._commit_new_snapshot(self.read(by_arrival=by_arrival), "rows")
