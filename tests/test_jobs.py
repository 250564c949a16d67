"""Job-level laws: stores, replays, streams, ingest, fixpoint."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import norm
from tracelink.config import LinkBounds
from tracelink.operators import traces as T
from tracelink.plans import maintenance, requests
from tracelink.sources.store import FeedbackStore, batch_tag


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def split_traces(spark, data_dir, out, parts=3):
    """Write the trace log as ``parts`` files in arrival order (one micro-batch each)."""
    tr = spark.read.parquet(os.path.join(data_dir, "traces.parquet"))
    tagged = tr.withColumn("_p", F.ntile(parts).over(Window.orderBy("arrived_at", "trace_id")))
    for i in range(1, parts + 1):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(out, f"part{i}"))


def test_linked_rows_never_change(spark, sf_mid, tmp_dir):
    before = spark.read.parquet(os.path.join(sf_mid, "feedback.parquet"))
    after = maintenance.reconcile_to_fixpoint(spark, sf_mid, bounds=LinkBounds(720, 50), store_root=os.path.join(tmp_dir, "fb"))
    linked_before = rows_of(before.where(F.col("link_mode") != "no_match"))
    assert set(linked_before) <= set(rows_of(after))
    assert after.count() == before.count()
    marker = [n for n in os.listdir(os.path.join(tmp_dir, "fb")) if n.startswith("_passes_")]
    passes = int(open(os.path.join(tmp_dir, "fb", marker[0])).read())
    assert passes > 1


def test_purge_and_preview_partition_and_purge_hides_rows(spark, sf_mid, tmp_dir):
    root = os.path.join(tmp_dir, "fb")
    kept = maintenance.purge_feedback(spark, sf_mid, user_id="svc-eval-runner", store_root=root)
    gone = maintenance.purge_preview(spark, sf_mid, user_id="svc-eval-runner")
    allrows = spark.read.parquet(os.path.join(sf_mid, "feedback.parquet"))
    assert gone.count() > 0
    assert sorted(rows_of(kept) + rows_of(gone)) == rows_of(allrows)
    reread = FeedbackStore(spark, root, seed=os.path.join(sf_mid, "feedback.parquet")).read()
    assert reread.where(F.col("user_id") == "svc-eval-runner").count() == 0


def test_feedback_store_replay_is_idempotent(spark, sf_small, tmp_dir):
    store = FeedbackStore(spark, os.path.join(tmp_dir, "fb"), seed=os.path.join(sf_small, "feedback.parquet"))
    store.create_if_absent()
    n = store.read().count()
    some = store.rows().limit(3).withColumn("feedback_id", F.concat(F.lit("x"), "feedback_id"))
    for _ in range(2):
        store.append_rows(some, batch_tag(0, 5))
    assert store.read().count() == n + 3


def test_insert_law_running_again_adds_nothing(spark, sf_mid, tmp_dir):
    root = os.path.join(tmp_dir, "fb")
    added = requests.feedback_insert(spark, sf_mid, store_root=root)
    assert added.count() > 0
    assert added.select("payload_hash").distinct().count() == added.count()
    from tracelink.operators import intake
    from tracelink.sources.tables import TableSet

    store = FeedbackStore(spark, root, seed=os.path.join(sf_mid, "feedback.parquet"))
    valid = intake.valid_fingerprinted(requests.parsed_requests(spark, sf_mid))
    assert intake.new_records(valid, store.rows()).count() == 0
    receipts = intake.duplicate_receipts(valid, TableSet(spark, sf_mid).feedback())
    per_hash = receipts.groupBy("feedback_id").agg(F.count_if(~F.col("was_duplicate")).alias("firsts"))
    assert per_hash.where("firsts > 1").count() == 0
