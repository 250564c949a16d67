"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored feedback table: 29 nullable columns in this order.
FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("feedback_id", T.StringType()),
        T.StructField("tracking_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("pims_id", T.StringType()),
        T.StructField("pims", T.StringType()),
        T.StructField("feedback_boolean", T.BooleanType()),
        T.StructField("feedback_score_1", T.DoubleType()),
        T.StructField("feedback_score_2", T.DoubleType()),
        T.StructField("feedback_comment_1", T.StringType()),
        T.StructField("feedback_comment_2", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_app", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("consumer_id", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("payload_hash", T.StringType()),
        T.StructField("link_mode", T.StringType()),
        T.StructField("link_target_trace_id", T.StringType()),
        T.StructField("link_window_seconds", T.IntegerType()),
        T.StructField("link_match_count", T.IntegerType()),
        T.StructField("link_reason", T.StringType()),
        T.StructField("auth_subject", T.StringType()),
        T.StructField("auth_scopes", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("validation_errors", T.ArrayType(T.StringType())),
    ]
)
FEEDBACK_COLUMNS = [f.name for f in FEEDBACK_SCHEMA.fields]

# The four link columns a relink or reconcile pass may change.
LINK_COLUMNS = ["link_mode", "link_target_trace_id", "link_match_count", "link_reason"]

# Trace index: one row per trace (repeated inserts may leave a few twice).
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("tracking_id", T.StringType()),
        T.StructField("request_time", T.TimestampType()),
    ]
)
INDEX_COLUMNS = [f.name for f in INDEX_SCHEMA.fields]

# Raw trace log as written by the serving layer; tracking_id, tags and
# trace_metadata are each optional.
TRACE_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("request_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("tracking_id", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("trace_metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("endpoint", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

# Received submissions, one row per request.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("auth_header", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The 17 payload fields, in declaration order.
PAYLOAD_FIELDS = [
    "schema_version",
    "tracking_id",
    "trace_id",
    "site_id",
    "user_id",
    "pims_id",
    "pims",
    "feedback_boolean",
    "feedback_score_1",
    "feedback_score_2",
    "feedback_comment_1",
    "feedback_comment_2",
    "timestamp",
    "source_app",
    "service_name",
    "consumer_id",
    "request_id",
]
REQUIRED_FIELDS = ["schema_version", "tracking_id", "pims", "timestamp"]
STRING_FIELDS = [
    f
    for f in PAYLOAD_FIELDS
    if f not in ("feedback_boolean", "feedback_score_1", "feedback_score_2", "timestamp")
]

# Parsed payload as produced by functions.parse.parse_payloads.
PARSED_COLUMNS = ["request_seq", "parse_ok"] + PAYLOAD_FIELDS[:13] + ["timestamp_text"] + PAYLOAD_FIELDS[13:]

# Per-request outcome of the ingest job.
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("details", T.ArrayType(T.StringType())),
        T.StructField("warnings", T.ArrayType(T.StringType())),
        T.StructField("limit_scope", T.StringType()),
        T.StructField("retry_after", T.IntegerType()),
        T.StructField("ip_key", T.StringType()),
        T.StructField("token_key", T.StringType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("feedback_id", T.StringType()),
        T.StructField("was_duplicate", T.BooleanType()),
        T.StructField("link_mode", T.StringType()),
    ]
)
