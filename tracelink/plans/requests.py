"""Jobs over the request log: parsing, validation, fingerprints, receipts, policies, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.functions import keys, validate
from tracelink.functions.parse import json_object, parse_payloads, trace_time
from tracelink.operators import intake
from tracelink.operators.link import link_as_seen, link_cascade
from tracelink.session import materialize, scratch_path, written
from tracelink.sources.store import FeedbackStore
from tracelink.sources.tables import TableSet, spread

# ID formats of the deployment these jobs serve (Java regular expressions).
TRACE_ID_PATTERN = r"^tr-[0-9a-f]{16}$"
TRACKING_ID_PATTERN = r"^trk_[0-9a-f]{16}$"
TRACE_MAX_AGE_SECONDS = 300
TRACKING_UNIQUE_SECONDS = 3600

REQUEST_CONTEXT = ("request_seq", "received_at", "client_ip", "auth_header", "correlation_id")


def parsed_requests(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = REQUEST_CONTEXT, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Every request with ``parse_ok`` and its typed payload, or only ``fields`` of it; ``keep`` columns copied.

    The parsed rows are materialized: they feed several branches, and the
    parse expressions are large enough that letting later filters and
    projections be folded into them makes planning and code generation
    explode.
    """
    parsed = parse_payloads(spread(TableSet(spark, data_dir).requests()), keep=keep)
    return materialize(parsed if fields is None else parsed.select(*keep, "parse_ok", *fields))


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload per request, or parse_ok = false with NULL fields."""
    return parsed_requests(spark, data_dir, keep=("request_seq",))


def _rule(spark: SparkSession, data_dir: str, rule, *fields: str) -> DataFrame:
    parsed = parsed_requests(spark, data_dir, ("request_seq",), fields).where(F.col("parse_ok"))
    return parsed.select("request_seq", rule().alias("errors"))


def validate_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema version must be allowed."""
    return _rule(spark, data_dir, validate.version_errors, "schema_version")


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """tracking_id and pims must not be blank."""
    return _rule(spark, data_dir, validate.required_errors, "tracking_id", "pims")


def validate_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp must carry a zone, and the zone must be UTC."""
    return _rule(spark, data_dir, validate.utc_errors, "timestamp_text")


def validate_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ID and name fields hold at most 255 characters."""
    return _rule(spark, data_dir, validate.length_errors, *[f for f, _ in validate.LENGTH_LIMITS])


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scores lie in [1, 5]."""
    return _rule(spark, data_dir, validate.score_errors, "feedback_score_1", "feedback_score_2")


def validate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both comments hold at most 2000 characters."""
    return _rule(spark, data_dir, validate.comment_errors, "feedback_comment_1", "feedback_comment_2")


def validate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """All validation messages in rule order, and whether the payload is valid."""
    return intake.with_errors(parsed_requests(spark, data_dir)).select("request_seq", "errors", "valid")


def validation_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many parsed requests each validation message rejects."""
    errs = intake.with_errors(parsed_requests(spark, data_dir)).select(
        "request_seq", F.explode(F.array_distinct("errors")).alias("message")
    )
    return errs.groupBy("message").agg(F.count(F.lit(1)).alias("requests"))


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests failing parse or validation, with stage, reasons and the raw body."""
    parsed = parsed_requests(spark, data_dir, keep=("request_seq", "received_at", "client_ip", "body"))
    errors = F.when(~F.col("parse_ok"), F.array(F.lit("body is not a valid feedback payload"))).otherwise(
        validate.all_errors()
    )
    out = parsed.select(
        "request_seq",
        "received_at",
        "client_ip",
        "body",
        F.when(F.col("parse_ok"), F.lit("validation")).otherwise(F.lit("parse")).alias("stage"),
        errors.alias("errors"),
    )
    return out.where(F.size("errors") > 0)


def request_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined requests to their own folder and return them.

    The folder is separate from anything accepted requests produce;
    ``out_dir`` defaults to a new folder under the checkpoint folder.
    """
    path = out_dir or scratch_path(spark, "quarantine")
    quarantined(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _valid(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """Valid payloads with their fingerprint; written when the caller reads them more than once."""
    valid = intake.valid_fingerprinted(parsed_requests(spark, data_dir))
    return written(valid) if reused else valid


def payload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 fingerprint and deterministic feedback ID of every valid payload."""
    return _valid(spark, data_dir).select("request_seq", "payload_hash", "feedback_id")


def payload_hash_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each valid payload's fingerprint is already stored."""
    stored = TableSet(spark, data_dir).feedback()
    return intake.mark_stored(_valid(spark, data_dir, reused=True), stored).select("request_seq", "payload_hash", "stored")


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback ID per valid submission and whether it repeats a stored or earlier one."""
    stored = TableSet(spark, data_dir).feedback()
    return intake.duplicate_receipts(_valid(spark, data_dir, reused=True), stored)


def insert_new(requests: DataFrame, store: FeedbackStore, index: DataFrame) -> DataFrame:
    """Append the valid payloads of ``requests`` that ``store`` does not hold, with their links.

    Returns feedback_id, payload_hash, request_seq, ingested_at of the rows
    written. Other jobs may write to the store at the same time.
    """
    tag = store.job_tag()
    rows = intake.fingerprinted(parse_payloads(spread(requests), keep=("request_seq", "received_at")))
    valid = written(rows.drop("errors", "parse_ok", "timestamp_text")).where("payload_hash IS NOT NULL")
    fresh = intake.first_new(valid, store.rows())
    # Links are found on the IDs alone; the payloads are moved once, to be stored.
    keys_only = valid.select("request_seq", "trace_id", "tracking_id").join(fresh, "request_seq", "left_semi")
    links = link_cascade(keys_only, index).drop("trace_id", "tracking_id")
    valid = valid.withColumn("feedback_id", keys.feedback_id(F.col("payload_hash")))
    store.append_rows(intake.feedback_records(valid.join(links, "request_seq")), tag)
    return valid.join(fresh, "request_seq", "left_semi").select(
        "feedback_id", "payload_hash", "request_seq", F.col("received_at").alias("ingested_at")
    )


def feedback_insert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Insert-once: append valid payloads whose hash is not stored yet, first submission wins.

    The store is seeded with the folder's feedback table and created if absent.
    """
    tables = TableSet(spark, data_dir)
    store = FeedbackStore(spark, store_root or scratch_path(spark, "feedback"), seed=tables.path("feedback"))
    store.create_if_absent()
    return insert_new(tables.requests(), store, tables.trace_index())


def throttle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit keys per request: address, bearer token, user."""
    p = parsed_requests(spark, data_dir, ("request_seq", "client_ip", "auth_header"), ("user_id",))
    return p.select(
        "request_seq",
        keys.ip_key(F.col("client_ip")).alias("ip_key"),
        keys.token_key(F.col("auth_header")).alias("token_key"),
        keys.user_key(F.col("parse_ok"), F.col("user_id")).alias("user_key"),
    )


def correlation_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caller's correlation ID when non-empty, else a replayable generated one."""
    r = TableSet(spark, data_dir).requests()
    return r.select(
        "request_seq",
        keys.correlation_id(F.col("correlation_id"), F.col("request_seq")).alias("correlation_id"),
        (~keys.non_empty(F.col("correlation_id"))).alias("generated"),
    )


def policy_trace_format(spark: SparkSession, data_dir: str, pattern: str | None = TRACE_ID_PATTERN) -> DataFrame:
    """Flag non-empty trace IDs that do not match the pattern from their start."""
    p = parsed_requests(spark, data_dir, ("request_seq",), ("trace_id",)).where(F.col("parse_ok") & keys.non_empty(F.col("trace_id")))
    return p.select("request_seq", intake.format_issue(F.col("trace_id"), pattern, "trace_id_format_invalid").alias("issue"))


def policy_tracking_format(
    spark: SparkSession, data_dir: str, pattern: str | None = TRACKING_ID_PATTERN
) -> DataFrame:
    """Flag non-empty tracking IDs that do not match the pattern from their start."""
    p = parsed_requests(spark, data_dir, ("request_seq",), ("tracking_id",)).where(F.col("parse_ok") & keys.non_empty(F.col("tracking_id")))
    return p.select(
        "request_seq", intake.format_issue(F.col("tracking_id"), pattern, "tracking_id_format_invalid").alias("issue")
    )


def _with_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableSet(spark, data_dir)
    parsed = parsed_requests(spark, data_dir, ("request_seq", "received_at"), ("trace_id",)).where(F.col("parse_ok"))
    return intake.with_trace_time(parsed, tables.trace_index())


def trace_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the trace index knows each payload's non-empty trace ID."""
    return _with_trace(spark, data_dir).select("request_seq", F.col("known").alias("exists"))


def trace_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest non-NULL indexed trace time for each payload's non-empty trace ID."""
    return _with_trace(spark, data_dir).select("request_seq", "trace_time")


def policy_trace_age(spark: SparkSession, data_dir: str, max_age_seconds: int = TRACE_MAX_AGE_SECONDS) -> DataFrame:
    """Flag unknown traces and traces older than the max age at the request's arrival."""
    rows = _with_trace(spark, data_dir)
    if max_age_seconds <= 0:
        return rows.select("request_seq", F.lit(None).cast("string").alias("issue")).limit(0)
    return rows.select(
        "request_seq", intake.trace_age_issue(F.col("received_at"), F.col("trace_time"), max_age_seconds).alias("issue")
    )


def tracking_recent_exists(
    spark: SparkSession, data_dir: str, window_seconds: int = TRACKING_UNIQUE_SECONDS
) -> DataFrame:
    """Whether stored feedback has the payload's tracking ID (and product, user) inside the window."""
    tables = TableSet(spark, data_dir)
    fields = ("tracking_id", "pims", "user_id")
    parsed = parsed_requests(spark, data_dir, ("request_seq", "received_at"), fields).where(F.col("parse_ok"))
    if window_seconds <= 0:
        return parsed.select("request_seq", F.lit(False).alias("recent_exists")).limit(0)
    return intake.recent_tracking(parsed, tables.feedback(), window_seconds).select("request_seq", "recent_exists")


def trace_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times that arrive as text, read from the ``timestamp`` field of every request body that is a JSON object."""
    fields = TableSet(spark, data_dir).requests().select("request_seq", json_object(F.col("body")).alias("fields"))
    value = fields.select("request_seq", F.try_element_at("fields", F.lit("timestamp")).alias("value"))
    texts = value.where(F.schema_of_variant("value") == "STRING").select(
        "request_seq", F.try_variant_get("value", "$", "string").alias("time_text")
    )
    return texts.select("request_seq", "time_text", trace_time(F.col("time_text")).alias("trace_time"))


def link_at_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each valid submission to the trace log as it stood when the submission arrived."""
    valid = intake.with_errors(parsed_requests(spark, data_dir)).where("valid")
    rows = valid.select("request_seq", "received_at", "trace_id", "tracking_id")
    return link_as_seen(rows, TableSet(spark, data_dir).traces())
