"""Hand-made cases for the linking, index, relinking and purge rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelink.config import LinkBounds
from tracelink.operators import relink as R
from tracelink.operators import traces as T
from tracelink.operators.intake import purge_condition
from tracelink.operators.link import link_cascade
from tracelink.schemas import FEEDBACK_SCHEMA, INDEX_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 31, tzinfo=UTC)


def ts(h, m=0, s=0, day=30):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


def feedback_rows(spark, rows):
    """rows: (feedback_id, tracking_id, trace_id, user_id, pims, ingested_at, link_mode)."""
    full = []
    for fid, trk, tr, user, pims, ing, mode in rows:
        d = {f.name: None for f in FEEDBACK_SCHEMA.fields}
        d.update(feedback_id=fid, tracking_id=trk, trace_id=tr, user_id=user, pims=pims, ingested_at=ing,
                 link_mode=mode, link_reason=mode, link_match_count=0, payload_hash="h" + fid, is_valid=True)
        full.append(tuple(d[f.name] for f in FEEDBACK_SCHEMA.fields))
    return spark.createDataFrame(full, FEEDBACK_SCHEMA)


def index_rows(spark, rows):
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def test_cascade_cases(spark):
    # Made-up index: ties, NULL times, a trace later than the feedback, an empty trace ID.
    idx = index_rows(spark, [
        ("tr-a", "k-tie", ts(10)), ("tr-b", "k-tie", ts(10)),
        ("tr-n1", "k-null", None), ("tr-n2", "k-null", None),
        ("tr-late", "k-late", ts(23)), ("tr-early", "k-late", ts(1)),
        ("", "k-empty", ts(5)),
        ("tr-one", "k-one", ts(3)),
        ("tr-known", None, ts(4)),
    ])
    fb = spark.createDataFrame([
        ("f1", "k-tie", None), ("f2", "k-null", None), ("f3", "k-late", ""), ("f4", "k-empty", None),
        ("f5", "k-one", "tr-unknown"), ("f6", "", "tr-unknown"), ("f7", "K-ONE", None), ("f8", "k-one ", None),
        ("f9", "whatever", "tr-known"), ("f10", None, None),
    ], "feedback_id string, tracking_id string, trace_id string")
    got = {r.feedback_id: (r.link_mode, r.link_target_trace_id, r.link_match_count, r.link_reason)
           for r in link_cascade(fb, idx).collect()}
    assert got["f1"] == ("tracking_id_recent_match", "tr-b", 2, "tracking_id_match")
    assert got["f2"] == ("tracking_id_recent_match", "tr-n2", 2, "tracking_id_match")
    assert got["f3"] == ("tracking_id_recent_match", "tr-late", 2, "tracking_id_match")
    assert got["f4"] == ("no_match", None, 0, "no_match")
    assert got["f5"] == ("tracking_id_exact_match", "tr-one", 1, "tracking_id_match")
    assert got["f6"] == ("no_match", None, 0, "missing_tracking_id")
    assert got["f7"] == ("no_match", None, 0, "no_match")
    assert got["f8"] == ("no_match", None, 0, "no_match")
    assert got["f9"] == ("trace_id_match", "tr-known", 1, "trace_id_verified")
    assert got["f10"] == ("no_match", None, 0, "missing_tracking_id")


def test_cascade_without_trace_table(spark):
    fb = spark.createDataFrame([("f1", "k", "tr"), ("f2", "", None), ("f3", "k", None)],
                               "feedback_id string, tracking_id string, trace_id string")
    got = {r.feedback_id: r.link_reason for r in link_cascade(fb, None).collect()}
    assert got == {"f1": "trace_table_unconfigured", "f2": "missing_tracking_id", "f3": "trace_table_unconfigured"}


def test_key_extraction_with_missing_columns(spark):
    df = spark.createDataFrame([("t1", {"tracking_id": "a", "trackingId": "x"}), ("t2", {"Tracking_ID": "y"})],
                               "trace_id string, tags map<string,string>")
    got = {r.trace_id: r.tracking_id for r in T.extract_tracking_keys(df).collect()}
    assert got == {"t1": "a", "t2": None}
    none = spark.createDataFrame([("t1",)], "trace_id string")
    assert [r.tracking_id for r in T.extract_tracking_keys(none).collect()] == [None]


def test_upsert_replaces_even_with_null_or_older(spark):
    idx = index_rows(spark, [("t1", "old", ts(12)), ("t1", "old", ts(12)), ("t2", "keep", ts(1)), ("t2", "keep", ts(1))])
    batch = spark.createDataFrame([
        ("t1", None, ts(2), None), ("t1", "b", ts(2), None), ("t3", "x", None, None), ("t3", None, None, None),
        (None, "dropped", ts(3), None),
    ], "trace_id string, tracking_id string, request_time timestamp, tags map<string,string>")
    norm = T.dedupe_batch(T.normalize_traces(batch))
    def aware(t):
        return t.replace(tzinfo=UTC) if t is not None else None

    got = sorted(((r.trace_id, r.tracking_id, aware(r.request_time)) for r in T.upsert_index(idx, norm).collect()),
                 key=lambda r: (r[0], r[1] or "", r[2] or AS_OF))
    assert got == [("t1", "b", ts(2)), ("t2", "keep", ts(1)), ("t2", "keep", ts(1)), ("t3", "x", None)]


def test_relink_never_touches_linked_rows_and_applies_to_repeats(spark):
    fb = feedback_rows(spark, [
        ("f1", "k1", "t1", None, "p", ts(1), "no_match"),
        ("f1", "k1", "t1", None, "p", ts(2), "no_match"),
        ("f2", "k1", "t1", None, "p", ts(1), "tracking_id_exact_match"),
    ])
    batch = spark.createDataFrame([("t1", "k1", ts(0))], "trace_id string, tracking_id string, request_time timestamp")
    upd = R.relink_by_trace(fb, batch)
    assert [r.feedback_id for r in upd.collect()] == ["f1"]
    out = R.apply_link_updates(fb, upd).collect()
    assert sorted((r.feedback_id, r.link_mode) for r in out) == [
        ("f1", "trace_id_match"), ("f1", "trace_id_match"), ("f2", "tracking_id_exact_match")]


def test_backlog_cap_counts_unmatchable_rows_and_cutoff_is_inclusive(spark):
    cutoff = AS_OF - dt.timedelta(hours=2)
    fb = feedback_rows(spark, [
        ("f0", "k", "never-1", None, "p", cutoff - dt.timedelta(microseconds=1), "no_match"),
        ("f1", "k", "never-2", None, "p", cutoff, "no_match"),
        ("f2", "k", "t-known", None, "p", cutoff + dt.timedelta(minutes=1), "no_match"),
    ])
    idx = index_rows(spark, [("t-known", "k", ts(1))])
    backlog = R.unmatched_backlog(fb, "trace_id", AS_OF, LinkBounds(2, 1)).collect()
    assert [(r.position, r.feedback_id) for r in backlog] == [(1, "f1")]
    assert R.reconcile_by_trace(fb, idx, AS_OF, LinkBounds(2, 1)).count() == 0
    assert [r.feedback_id for r in R.reconcile_by_trace(fb, idx, AS_OF, LinkBounds(2, 2)).collect()] == ["f2"]


def test_purge_rules(spark):
    fb = feedback_rows(spark, [
        ("f1", "k", None, None, "p", AS_OF - dt.timedelta(days=3), "no_match"),
        ("f2", "k", None, "u1", "p", AS_OF - dt.timedelta(days=1), "no_match"),
        ("f3", "k", None, "u1", "q", AS_OF, "no_match"),
    ])
    with pytest.raises(ValueError):
        purge_condition(None, None, "", None, AS_OF)

    def purged(**kw):
        cond = purge_condition(kw.get("days"), kw.get("tracking"), kw.get("user"), kw.get("pims"), AS_OF)
        hit = {r.feedback_id for r in fb.where(F.coalesce(cond, F.lit(False))).collect()}
        kept = {r.feedback_id for r in fb.where(~F.coalesce(cond, F.lit(False))).collect()}
        assert hit | kept == {"f1", "f2", "f3"} and not hit & kept
        return hit

    assert purged(days=0) == {"f1", "f2"}
    assert purged(days=2) == {"f1"}
    assert purged(user="u1") == {"f2", "f3"}
    assert purged(user="u1", pims="p") == {"f2"}
    assert purged(tracking="K") == set()
