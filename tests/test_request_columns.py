"""Jobs that derive a few columns per request, with their results written out; all requests are made up for the test."""

import datetime as dt
import json

import pytest

from tests import models
from tracelink.config import RateLimits
from tracelink.plans import requests, throttling

TRACE, TRACKING = "tr-0123456789abcdef", "trk_0123456789abcdef"
BASE = {"schema_version": "v1", "tracking_id": TRACKING, "pims": "p", "timestamp": "2026-03-01T10:00:00Z"}


def at(hour, minute=0, second=0):
    return dt.datetime(2026, 3, 1, hour, minute, second, tzinfo=dt.timezone.utc)


def body(**fields):
    return json.dumps(BASE | fields)


REQUESTS = [
    (1, at(10), "10.0.0.1", "Bearer abc", "c1", body(trace_id=TRACE, user_id="u")),
    (2, at(10, 0, 10), None, "Basic x", "", body(trace_id="bad id", tracking_id="odd")),
    (3, at(10, 0, 20), "10.0.0.1", "BEARER  abc ", None, "{"),
    (4, at(10, 0, 30), "10.0.0.2", None, None, body(tracking_id=" ", feedback_score_1=9)),
    (5, at(10, 0, 40), "10.0.0.1", "bearer ", None, body(trace_id="", user_id="v")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("requests"))
    stored = models.payload_hash(models.parse(REQUESTS[0][-1]))
    tables = {
        "requests": (
            REQUESTS,
            "request_seq long, received_at timestamp, client_ip string, auth_header string, correlation_id string, body string",
        ),
        "trace_index": (
            [(TRACE, TRACKING, at(9, 50)), (TRACE, TRACKING, None), (TRACE, None, at(9))],
            "trace_id string, tracking_id string, request_time timestamp",
        ),
        "feedback": (
            [(stored, TRACKING, "p", "u", at(9, 30)), ("other", "odd", "p", None, at(8)), ("more", " ", "q", None, at(10))],
            "payload_hash string, tracking_id string, pims string, user_id string, ingested_at timestamp",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


SCORE = "feedback_score_1 must be between 1 and 5"
CASES = [
    (
        requests.throttle_keys,
        [
            (1, "ip:10.0.0.1", "token:abc", "user:u"),
            (2, "ip:unknown", None, None),
            (3, "ip:10.0.0.1", "token:abc", None),
            (4, "ip:10.0.0.2", None, None),
            (5, "ip:10.0.0.1", None, "user:v"),
        ],
    ),
    (requests.payload_hash_exists, [(1, True), (2, False), (5, False)]),
    (requests.trace_exists, [(1, True), (2, False)]),
    (requests.trace_time_lookup, [(1, at(9, 50)), (2, None)]),
    (requests.policy_trace_age, [(1, "trace_id_too_old"), (2, "trace_id_not_found")]),
    (requests.policy_trace_format, [(1, None), (2, "trace_id_format_invalid")]),
    (
        requests.policy_tracking_format,
        [(1, None), (2, "tracking_id_format_invalid"), (4, "tracking_id_format_invalid"), (5, None)],
    ),
    # The last request has another user than the stored row.
    (requests.tracking_recent_exists, [(1, True), (2, False), (4, False), (5, False)]),
    (requests.validation_error_counts, [("tracking_id is required", 1), (SCORE, 1)]),
]


@pytest.mark.parametrize("job,want", CASES, ids=[c[0].__name__ for c in CASES])
def test_columns(spark, folder, job, want):
    rows = job(spark, folder).drop("payload_hash").collect()
    got = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_correlation_ids(spark, folder):
    rows = {r.request_seq: r for r in requests.correlation_id(spark, folder).collect()}
    assert (rows[1].correlation_id, rows[1].generated) == ("c1", False)
    made = [rows[k].correlation_id for k in (2, 3, 4, 5)]
    assert all(rows[k].generated for k in (2, 3, 4, 5)) and len(set(made)) == 4 and {len(m) for m in made} == {36}


def test_quarantine_keeps_body_and_reasons(spark, folder):
    rows = {r.request_seq: (r.stage, r.body, r.errors) for r in requests.request_quarantine(spark, folder).collect()}
    assert rows == {
        3: ("parse", "{", ["body is not a valid feedback payload"]),
        4: ("validation", REQUESTS[3][-1], ["tracking_id is required", SCORE]),
    }


def test_second_request_of_an_address_waits(spark, folder):
    # Twenty seconds are left; the delay is the next whole second after that.
    limits = RateLimits(per_ip=1, per_token=9, per_user=9, window_seconds=60)
    rows = {tuple(r) for r in throttling.rate_limit_scopes(spark, folder, limits).collect()}
    assert rows == {(1, True, None, 0), (2, True, None, 0), (4, True, None, 0), (5, False, "ip", 21)}
