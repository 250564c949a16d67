"""Jobs over the request log write each request's text once and move only narrow rows between their gates."""

import glob
import os

import pytest
from tracelink.plans import requests
from tracelink.schemas import FEEDBACK_SCHEMA
from tracelink.session import checkpoint_dir
from tracelink.sources.store import FeedbackStore
from tracelink.sources.tables import conform


def writes_with(spark, column, job):
    """How many of the intermediate tables that ``job`` writes have ``column``."""
    pattern = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "tracelink", "step-*")
    before = set(glob.glob(pattern))
    job()
    return sum(column in spark.read.parquet(path).columns for path in set(glob.glob(pattern)) - before)


def test_insert_writes_each_payload_once(spark, sf_small):
    assert writes_with(spark, "feedback_comment_1", lambda: requests.feedback_insert(spark, sf_small)) == 1


def test_only_named_columns_of_side_by_side_writers_are_read(spark, tmp_dir):
    """Two writers stored payload p; the invented row received first stays."""
    seed = os.path.join(tmp_dir, "seed.parquet")
    spark.createDataFrame([], FEEDBACK_SCHEMA).write.parquet(seed)
    store = FeedbackStore(spark, os.path.join(tmp_dir, "store"), seed)
    store.create_if_absent()
    for rows in ([("a", "p", 2), ("b", "q", 2)], [("a", "p", 1)]):
        new = spark.createDataFrame(rows, "feedback_id string, payload_hash string, at int").selectExpr(
            "*", "timestamp_seconds(at) AS ingested_at", "'a comment' AS feedback_comment_1", "concat('by ', at) AS link_mode"
        )
        store.append_rows(conform(new, FEEDBACK_SCHEMA), store.job_tag())
    got = store.read(columns=["feedback_id", "link_mode"])
    assert sorted(map(tuple, got.collect())) == [("a", "by 1"), ("b", "by 2")]
    scans = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    assert "feedback_comment_1" in scans(store.read()) and "feedback_comment_1" not in scans(got)
