"""Validation rules for parsed payloads, as array-of-message column expressions.

Every rule yields the messages of its group in rule order; ``all_errors``
concatenates the groups in the order version, required, UTC, lengths,
scores, comments. Any message rejects the record.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelink.config import (
    ALLOWED_SCHEMA_VERSIONS,
    MAX_COMMENT_LENGTH,
    MAX_ID_LENGTH,
    MAX_NAME_LENGTH,
    SCORE_MAX,
    SCORE_MIN,
)
from tracelink.functions.keys import is_blank
from tracelink.functions.parse import ISO_TIMESTAMP, iso_zone_offset_seconds

# The ten bounded fields, in check order, with their limits.
LENGTH_LIMITS = [
    ("tracking_id", MAX_ID_LENGTH),
    ("trace_id", MAX_ID_LENGTH),
    ("site_id", MAX_ID_LENGTH),
    ("user_id", MAX_ID_LENGTH),
    ("pims_id", MAX_ID_LENGTH),
    ("pims", MAX_NAME_LENGTH),
    ("source_app", MAX_NAME_LENGTH),
    ("service_name", MAX_NAME_LENGTH),
    ("consumer_id", MAX_NAME_LENGTH),
    ("request_id", MAX_ID_LENGTH),
]

VERSION_MESSAGE = "schema_version must be one of [" + ", ".join(f"'{v}'" for v in sorted(ALLOWED_SCHEMA_VERSIONS)) + "]"
NO_ZONE_MESSAGE = "timestamp must include timezone (ISO-8601 UTC)"
NOT_UTC_MESSAGE = "timestamp must be UTC (ISO-8601 with Z)"


def _msgs(*items: Column) -> Column:
    return F.array_compact(F.array(*items))


def version_errors() -> Column:
    return _msgs(F.when(~F.col("schema_version").isin(*ALLOWED_SCHEMA_VERSIONS), F.lit(VERSION_MESSAGE)))


def required_errors() -> Column:
    return _msgs(
        F.when(is_blank(F.col("tracking_id")), F.lit("tracking_id is required")),
        F.when(is_blank(F.col("pims")), F.lit("pims is required")),
    )


def utc_errors() -> Column:
    """Zone checks on the sent timestamp text; Unix seconds are UTC by definition."""
    text = F.col("timestamp_text")
    iso = text.isNotNull() & text.rlike(ISO_TIMESTAMP)
    offset = iso_zone_offset_seconds(text)
    return _msgs(
        F.when(iso & offset.isNull(), F.lit(NO_ZONE_MESSAGE)).when(iso & (offset != 0), F.lit(NOT_UTC_MESSAGE))
    )


def length_errors() -> Column:
    return _msgs(
        *[F.when(F.length(F.col(f)) > limit, F.lit(f"{f} exceeds max length {limit}")) for f, limit in LENGTH_LIMITS]
    )


def _bad_score(c: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | (c < SCORE_MIN) | (c > SCORE_MAX))


def score_errors() -> Column:
    return _msgs(
        *[
            F.when(_bad_score(F.col(f)), F.lit(f"{f} must be between {SCORE_MIN} and {SCORE_MAX}"))
            for f in ("feedback_score_1", "feedback_score_2")
        ]
    )


def comment_errors() -> Column:
    return _msgs(
        *[
            F.when(F.length(F.col(f)) > MAX_COMMENT_LENGTH, F.lit(f"{f} exceeds max length"))
            for f in ("feedback_comment_1", "feedback_comment_2")
        ]
    )


@lru_cache(maxsize=1)
def all_errors() -> Column:
    """Every message of every rule, in rule order (built once per process)."""
    return F.concat(
        version_errors(), required_errors(), utc_errors(), length_errors(), score_errors(), comment_errors()
    )


RULES = {
    "version": version_errors,
    "required": required_errors,
    "utc": utc_errors,
    "lengths": length_errors,
    "scores": score_errors,
    "comments": comment_errors,
}
