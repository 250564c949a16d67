"""Jobs that run again, or side by side, on the same store keep what other runs stored."""

from datetime import timedelta

from tracelink.config import DEFAULT_AS_OF
from tracelink.plans import maintenance, requests, together
from tracelink.session import written
from tracelink.sources.store import FeedbackStore


def test_second_insert_keeps_the_first(spark, sf_small, tmp_dir):
    store = FeedbackStore(spark, tmp_dir, seed=f"{sf_small}/feedback.parquet")
    seeded = spark.read.parquet(f"{sf_small}/feedback.parquet").count()
    added = requests.feedback_insert(spark, sf_small, store_root=tmp_dir).count()
    assert added > 0 and store.read().count() == seeded + added
    assert requests.feedback_insert(spark, sf_small, store_root=tmp_dir).count() == 0
    assert store.read().count() == seeded + added


def test_later_sweep_keeps_links(spark, sf_small, tmp_dir):
    first = maintenance.reconcile_sweep(spark, sf_small, store_root=tmp_dir).where("link_mode = 'no_match'").count()
    later = DEFAULT_AS_OF + timedelta(days=60)
    again = maintenance.reconcile_sweep(spark, sf_small, as_of=later, store_root=tmp_dir)
    assert again.where("link_mode = 'no_match'").count() <= first


def test_two_open_writers_keep_both_sets_of_rows(spark, sf_small, tmp_dir):
    stores = [FeedbackStore(spark, tmp_dir, seed=f"{sf_small}/feedback.parquet") for _ in range(2)]
    stores[0].create_if_absent()
    rows, tags = stores[0].read(), [s.job_tag() for s in stores]
    before = rows.count()
    new = rows.limit(8).selectExpr("* EXCEPT (payload_hash)", "concat('new', monotonically_increasing_id()) AS payload_hash")
    new = written(new)
    parts = [new.limit(5), new.subtract(new.limit(2))]  # three payloads reach both jobs
    for store, tag, part in zip(stores, tags, parts):
        store.append_rows(part, tag)
    assert [s.read().count() for s in stores] == [before + 8] * 2


def test_side_by_side_equals_one_after_another(spark, sf_small, tmp_dir):
    rows = lambda df: sorted(map(str, df.collect()))
    got = together.concurrent_jobs(spark, sf_small, tmp_dir)
    added = requests.feedback_insert(spark, sf_small).select("feedback_id", "payload_hash")
    assert rows(got.where("is_new").select(added.columns)) == rows(added)
    links = ["feedback_id", "payload_hash", "link_mode", "link_target_trace_id"]
    assert rows(got.where("NOT is_new").select(links)) == rows(maintenance.link_microbatch(spark, sf_small).select(links))
