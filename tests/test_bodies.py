"""Single request bodies with the result written out; all values are made up for the test."""

import datetime as dt
import json
import math

import pytest

from tracelink.functions.parse import parse_payloads

BASE = {"schema_version": "v1", "tracking_id": "t", "pims": "p", "timestamp": "2026-03-01T10:00:00Z"}
GOOD = json.dumps(BASE)


def at(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def body(**fields):
    return json.dumps(BASE | fields)


CASES = [
    (GOOD, at(2026, 3, 1, 10)),
    (f" \n{GOOD}\t ", at(2026, 3, 1, 10)),
    (GOOD + " xyz", None),
    (GOOD + "}", None),
    (GOOD + GOOD, None),
    (GOOD + "," + GOOD, None),
    (GOOD + "]", None),
    (GOOD + ',"x"]', None),
    ("[" + GOOD + "]", None),
    ("", None),
    (body(timestamp="nan"), None),
    (body(timestamp="inf"), None),
    (body(timestamp=1e18), None),
    (body(timestamp="99999999999999999999"), None),
    (body(timestamp=9e15), None),
    (body(timestamp="0000-01-01"), None),
    (body(timestamp="2026-03-01T10:00:00.1234567Z"), at(2026, 3, 1, 10, 0, 0, 123456)),
    (body(timestamp="2026-03-01 10:00:00.123456789+02:00"), at(2026, 3, 1, 8, 0, 0, 123456)),
    (body(timestamp="2026-03-01T10:00+01:75"), None),
    (body(timestamp="2026-03-01T10:00+0160"), None),
    (body(timestamp="2026-03-01T10:00+01:59"), at(2026, 3, 1, 8, 1)),
    (body(timestamp="9999-12-31T23:00-05:00"), None),
    (body(timestamp="9999-12-31T23:59:59Z"), at(9999, 12, 31, 23, 59, 59)),
    (body(timestamp="0001-01-01T00:00+01:00"), None),
    (body(timestamp=1767225600), at(2026, 1, 1)),
    (body(timestamp="1767225600000"), at(2026, 1, 1)),
]


def test_bodies(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    got = parse_payloads(spark.createDataFrame(rows, "request_seq long, body string"))
    got = got.selectExpr("request_seq", "parse_ok", "unix_micros(timestamp) AS t").collect()
    micros = lambda t: None if t is None else round(t.timestamp() * 1_000_000)
    want = [(i, t is not None, micros(t)) for i, (_, t) in enumerate(CASES)]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("text", ["nan", "-nan", "+NaN"])
def test_text_that_is_not_a_number_stays_nan(spark, text):
    rows = [(1, body(feedback_score_1=text))]
    row = parse_payloads(spark.createDataFrame(rows, "request_seq long, body string")).first()
    assert row.parse_ok and math.isnan(row.feedback_score_1)
