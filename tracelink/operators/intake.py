"""Request-side operators: validation split, fingerprints, insert-once, ID policies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink.functions import validate
from tracelink.functions.fingerprint import payload_hash, with_fingerprint
from tracelink.functions.keys import as_of_literal, feedback_id, non_empty
from tracelink.schemas import FEEDBACK_COLUMNS, FEEDBACK_SCHEMA
from tracelink.session import written


def with_errors(parsed: DataFrame) -> DataFrame:
    """Parsed rows (parse_ok only) with their ordered validation messages and ``valid``."""
    return parsed.where(F.col("parse_ok")).withColumn("errors", validate.all_errors()).withColumn(
        "valid", F.size("errors") == 0
    )


def valid_fingerprinted(parsed: DataFrame) -> DataFrame:
    """Valid payloads with ``payload_hash`` and ``feedback_id``."""
    return with_fingerprint(with_errors(parsed).where(F.col("valid")))


def fingerprinted(parsed: DataFrame) -> DataFrame:
    """All parsed rows with their ``errors`` and, if valid, their ``payload_hash``.

    Nothing is filtered, so that this can be planned together with the parse.
    """
    errors = F.when(F.col("parse_ok"), validate.all_errors()).otherwise(F.array().cast("array<string>"))
    valid = F.col("parse_ok") & (F.size("errors") == 0)
    return parsed.withColumn("errors", errors).withColumn("payload_hash", F.when(valid, payload_hash()))


def stored_hashes(feedback: DataFrame, candidates: DataFrame) -> DataFrame:
    """The payload hashes of ``candidates`` that are stored, each once.

    Other stored hashes are filtered out first; if the candidates are few,
    that happens where the table is read.
    """
    return feedback.select("payload_hash").join(candidates.select("payload_hash"), "payload_hash", "left_semi").distinct()


def one_per_payload(feedback: DataFrame) -> DataFrame:
    """One stored row per payload hash: a linked one before an unlinked one, then the one stored first."""
    unlinked = F.col("link_mode").eqNullSafe("no_match").alias("unlinked")
    row = F.struct(*FEEDBACK_COLUMNS).alias("row")
    best = F.min(F.struct(unlinked, "ingested_at", "feedback_id", row)).alias("best")
    return feedback.groupBy("payload_hash").agg(best).select("best.row.*")


def mark_stored(candidates: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add ``stored``: true when the feedback table already holds the candidate's hash."""
    hashes = stored_hashes(feedback, candidates).withColumn("_stored", F.lit(True))
    return candidates.join(hashes, "payload_hash", "left").withColumn(
        "stored", F.coalesce(F.col("_stored"), F.lit(False))
    ).drop("_stored")


def first_per_hash(candidates: DataFrame) -> DataFrame:
    """The first submission of each hash by (received_at, request_seq): payload_hash, first_seq."""
    first = F.min(F.struct(F.col("received_at").alias("t"), F.col("request_seq").alias("s")))
    return candidates.groupBy("payload_hash").agg(first.alias("_first")).select(
        "payload_hash", F.col("_first.s").alias("first_seq")
    )


def already_stored(candidates: DataFrame, feedback: DataFrame) -> DataFrame:
    """request_seq of the candidates whose payload hash the feedback table holds, written."""
    asked = candidates.select("payload_hash", "request_seq")
    return written(feedback.select("payload_hash").join(asked, "payload_hash").select("request_seq").distinct())


def first_new(candidates: DataFrame, feedback: DataFrame) -> DataFrame:
    """request_seq of the first submission of each payload hash that is not stored yet, written."""
    firsts = written(first_per_hash(candidates))
    known = feedback.select("payload_hash").join(firsts, "payload_hash").select("first_seq").distinct()
    return written(firsts.join(known, "first_seq", "left_anti").select(F.col("first_seq").alias("request_seq")))


def duplicate_receipts(candidates: DataFrame, feedback: DataFrame) -> DataFrame:
    """Each candidate's feedback_id and whether a stored row or an earlier candidate has its hash.

    The first submission per hash is found with a partial aggregate, so a
    payload retried millions of times does not gather in one task.
    """
    marked = mark_stored(candidates, feedback).join(first_per_hash(candidates), "payload_hash", "inner")
    dup = F.col("stored") | (F.col("request_seq") != F.col("first_seq"))
    return marked.select("request_seq", feedback_id(F.col("payload_hash")).alias("feedback_id"), dup.alias("was_duplicate"))


def new_records(candidates: DataFrame, feedback: DataFrame) -> DataFrame:
    """Candidates whose hash is not stored yet, first submission per hash only."""
    fresh = candidates.join(stored_hashes(feedback, candidates), "payload_hash", "left_anti")
    firsts = first_per_hash(fresh)
    return fresh.join(firsts, (fresh["payload_hash"] == firsts["payload_hash"]) & (fresh["request_seq"] == firsts["first_seq"]), "left_semi")


def feedback_records(rows: DataFrame) -> DataFrame:
    """Stored-table rows (29 columns) from linked, fingerprinted payload rows.

    ``ingested_at`` is the request's ``received_at``; the auth columns and
    ``validation_errors`` are NULL, ``is_valid`` is true and the link window
    is NULL.
    """
    values = {
        "ingested_at": F.col("received_at"),
        "link_window_seconds": F.lit(None),
        "auth_subject": F.lit(None),
        "auth_scopes": F.lit(None),
        "is_valid": F.lit(True),
        "validation_errors": F.lit(None),
    }
    cols = []
    for field in FEEDBACK_SCHEMA.fields:
        expr = values.get(field.name, F.col(field.name) if field.name in rows.columns else F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return rows.select(*cols).select(*FEEDBACK_COLUMNS)


# ---- ID policies ------------------------------------------------------------


def anchored(pattern: str) -> str:
    """Java regex that must match from the first character (like Python's re.match)."""
    return r"\A(?:" + pattern + ")"


def format_issue(value: F.Column, pattern: str | None, issue: str) -> F.Column:
    """``issue`` when ``value`` does not match ``pattern`` from its start; NULL otherwise."""
    if not pattern:
        return F.lit(None).cast("string")
    return F.when(~value.rlike(anchored(pattern)), F.lit(issue))


def trace_times(index: DataFrame) -> DataFrame:
    """Per trace_id, the greatest non-NULL request_time (NULL when all are NULL)."""
    return index.groupBy("trace_id").agg(F.max("request_time").alias("trace_time"))


def with_trace_time(parsed: DataFrame, index: DataFrame) -> DataFrame:
    """Parsed rows with a non-empty trace_id plus ``known`` and ``trace_time`` from the index."""
    times = trace_times(index).withColumn("_known", F.lit(True))
    rows = parsed.where(non_empty(F.col("trace_id")))
    return rows.join(times, "trace_id", "left").withColumn("known", F.coalesce(F.col("_known"), F.lit(False))).drop(
        "_known"
    )


def trace_age_issue(received_at: F.Column, trace_time: F.Column, max_age_seconds: int) -> F.Column:
    """``trace_id_not_found`` / ``trace_id_too_old`` (strictly older than the max age), else NULL."""
    age_us = F.unix_micros(received_at) - F.unix_micros(trace_time)
    return F.when(trace_time.isNull(), F.lit("trace_id_not_found")).when(
        age_us > F.lit(int(max_age_seconds) * 1_000_000), F.lit("trace_id_too_old")
    )


def recent_tracking(parsed: DataFrame, feedback: DataFrame, window_seconds: int, since_us: int | None = None) -> DataFrame:
    """Add ``recent_exists`` to parsed rows with a non-empty tracking_id.

    True when a stored row has the same tracking_id and pims, ingested_at
    at or after received_at minus the window, and, when the request has a
    non-empty user_id, the same user_id. Stored rows later than the request
    count, so only the latest stored time per key matters: the lookup is two
    partial aggregates and two equi-joins. With ``since_us``, the earliest
    received_at, rows stored too early for any request are left out at once.
    """
    rows = parsed.where(non_empty(F.col("tracking_id")))
    if since_us is not None:
        feedback = feedback.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(since_us - int(window_seconds) * 1_000_000)))
        latest = F.max("ingested_at").alias("ingested_at")
        feedback = written(feedback.groupBy("tracking_id", "pims", "user_id").agg(latest))
    any_user = feedback.groupBy("tracking_id", "pims").agg(F.max("ingested_at").alias("_latest_any"))
    per_user = (
        feedback.where(non_empty(F.col("user_id")))
        .groupBy("tracking_id", "pims", "user_id")
        .agg(F.max("ingested_at").alias("_latest_user"))
    )
    joined = rows.join(any_user, ["tracking_id", "pims"], "left").join(
        per_user, ["tracking_id", "pims", "user_id"], "left"
    )
    latest = F.when(non_empty(F.col("user_id")), F.col("_latest_user")).otherwise(F.col("_latest_any"))
    cutoff_us = F.unix_micros(F.col("received_at")) - F.lit(int(window_seconds) * 1_000_000)
    exists = F.coalesce(F.unix_micros(latest) >= cutoff_us, F.lit(False))
    return joined.withColumn("recent_exists", exists).drop("_latest_any", "_latest_user")


def purge_condition(
    retention_days: int | None,
    tracking_id: str | None,
    user_id: str | None,
    pims: str | None,
    as_of: datetime,
) -> F.Column:
    """Conjunction of the given purge conditions; refuses to build an empty one.

    NULL or empty strings mean "not given"; a retention of 0 days is a
    condition. The age cutoff is strict (``ingested_at < as_of - days``).
    """
    conds = []
    if retention_days is not None:
        if retention_days < 0:
            raise ValueError("retention_days must be >= 0")
        cutoff = F.timestamp_micros(F.unix_micros(as_of_literal(as_of)) - F.lit(int(retention_days) * 86_400_000_000))
        conds.append(F.col("ingested_at") < cutoff)
    for col, value in (("tracking_id", tracking_id), ("user_id", user_id), ("pims", pims)):
        if value is not None and value != "":
            conds.append(F.col(col) == F.lit(value))
    if not conds:
        raise ValueError("purge needs at least one condition")
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond
