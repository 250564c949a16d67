"""Links against the trace log as it stood at a submission, and trace times given as text."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tracelink.functions.parse import trace_time
from tracelink.operators.link import link_as_seen

NOON = datetime(2026, 3, 1, 12)


def at(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def test_links_see_only_arrived_traces(spark):
    # Invented traces: (trace_id, request_time, arrived_at, tracking ID in the tags).
    traces = [("t1", at(0), at(0), "k"), ("t2", at(-5), at(1), "k"), ("t2", at(-5), at(1), "k"), (None, at(9), at(3), "k"), ("t3", None, at(0), "n")]
    traces = [(t, r, a, {"tracking_id": k}) for t, r, a, k in traces]
    log = spark.createDataFrame(traces, "trace_id string, request_time timestamp, arrived_at timestamp, tags map<string,string>")
    asked = [
        (1, at(-0.01), "t1", "k"),  # before any trace
        (2, at(0), "t1", "other"),  # the trace arrives at the same instant
        (3, at(0.2), "t2", "k"),  # its own trace is not there yet
        (4, at(2), "", "k"),
        (5, at(4), None, "k"),  # the latest trace has no ID
        (6, at(2), None, "n"),
        (7, at(2), None, "K"),
    ]
    rows = spark.createDataFrame(asked, "request_seq long, received_at timestamp, trace_id string, tracking_id string")
    got = {r[0]: tuple(r[1:4]) for r in link_as_seen(rows, log).collect()}
    none = ("no_match", None, 0)
    assert got == {
        1: none,
        2: ("trace_id_match", "t1", 1),
        3: ("tracking_id_exact_match", "t1", 1),
        4: ("tracking_id_recent_match", "t1", 3),
        5: none,
        6: ("tracking_id_exact_match", "t3", 1),
        7: none,
    }


def test_trace_times(spark):
    times = {
        "2026-03-01": "2026-03-01 00:00:00",
        "2026-03-01T10:20": "2026-03-01 10:20:00",
        "2026-03-01 10:20:30.123456789": "2026-03-01 10:20:30.123456",
        "2026-03-01T10:20:30Z": "2026-03-01 10:20:30",
        "2026-03-01T00:20:30+05:30": "2026-02-28 18:50:30",
        "2026-03-01T23:00-02:00": "2026-03-02 01:00:00",
        "2026-02-30": None, "2026-03-01T25:00": None, "2026-03-01T10:61": None, "2026-03-01T10:00+01:75": None,
        "": None, " 2026-03-01": None, "2026-03-01 ": None, "1772359200": None, "yesterday": None, "9999-12-31T23:00-05:00": None,
    }
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    micros = {None if v is None else v: None for v in times.values()}
    known = spark.createDataFrame([(v,) for v in micros if v], "v string").select("v", F.unix_micros(F.to_timestamp(F.concat("v", F.lit("+00:00")))).alias("u"))
    micros |= {r.v: r.u for r in known.collect()}
    got = {r.t: r.u for r in rows.select("t", F.unix_micros(trace_time(F.col("t"))).alias("u")).collect()}
    assert got == {t: micros[v] for t, v in times.items()}
