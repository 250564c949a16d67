"""Reports over the stored tables: coverage, backlog, ratings, rates, orphans, delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.config import DEFAULT_AS_OF, SWEEP_BOUNDS
from tracelink.functions.keys import as_of_literal, ip_key, minus_seconds, non_empty, utc_date
from tracelink.operators.windows import trailing_window
from tracelink.sources.tables import TableSet

LINKED_BY_TRACKING = ("tracking_id_exact_match", "tracking_id_recent_match")
LINKED_MODES = ("trace_id_match",) + LINKED_BY_TRACKING


def link_coverage_by_pims_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feedback per product and UTC ingest day: how much is linked, and how."""
    fb = TableSet(spark, data_dir).feedback()
    by_trace = F.count_if(F.col("link_mode") == "trace_id_match")
    by_tracking = F.count_if(F.col("link_mode").isin(*LINKED_BY_TRACKING))
    agg = fb.groupBy("pims", utc_date(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"), by_trace.alias("by_trace"), by_tracking.alias("by_tracking")
    )
    return agg.select(
        "pims", "day", "submissions", "by_trace", "by_tracking",
        (F.col("by_trace") + F.col("by_tracking")).alias("linked"),
        ((F.col("by_trace") + F.col("by_tracking")) / F.col("submissions")).alias("linked_share"),
    )


LINK_COVERAGE_BY_PIMS_DAY_SQL = """
SELECT pims, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS submissions,
  count(*) FILTER (WHERE link_mode = 'trace_id_match') AS by_trace,
  count(*) FILTER (WHERE link_mode IN ('tracking_id_exact_match', 'tracking_id_recent_match')) AS by_tracking,
  count(*) FILTER (WHERE link_mode IN ('trace_id_match', 'tracking_id_exact_match', 'tracking_id_recent_match')) AS linked,
  count(*) FILTER (WHERE link_mode IN ('trace_id_match', 'tracking_id_exact_match', 'tracking_id_recent_match')) / count(*) AS linked_share
FROM feedback GROUP BY 1, 2
"""


def stale_backlog(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  lookback_hours: int = SWEEP_BOUNDS.lookback_hours) -> DataFrame:
    """Unlinked feedback older than the sweep's lookback, per product."""
    fb = TableSet(spark, data_dir).feedback()
    cutoff = minus_seconds(as_of_literal(as_of), lookback_hours * 3600)
    stale = fb.where((F.col("link_mode") == "no_match") & (F.col("ingested_at") < cutoff))
    return stale.groupBy("pims").agg(
        F.count(F.lit(1)).alias("stale_rows"),
        F.count("trace_id").alias("with_trace_id"),
        F.min("ingested_at").alias("oldest"),
        F.max("ingested_at").alias("newest"),
    )


STALE_BACKLOG_SQL = """
SELECT pims, count(*) AS stale_rows, count(trace_id) AS with_trace_id, min(ingested_at) AS oldest, max(ingested_at) AS newest
FROM feedback WHERE link_mode = 'no_match' AND ingested_at < TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 720 HOUR
GROUP BY pims
"""


def _one_per_feedback_id(fb: DataFrame) -> DataFrame:
    """Collapse repeats of a feedback_id (same payload) to its earliest stored row."""
    first = F.min(F.struct("ingested_at", *[c for c in fb.columns if c not in ("feedback_id", "ingested_at")]))
    return fb.groupBy("feedback_id").agg(first.alias("r")).select("feedback_id", "r.*")


def feedback_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per product and service, each stored payload counted once."""
    fb = TableSet(spark, data_dir).feedback().select(
        "feedback_id", "ingested_at", "pims", "service_name", "feedback_score_1", "feedback_boolean"
    )
    rec = _one_per_feedback_id(fb)
    up = F.count_if(F.col("feedback_boolean"))
    down = F.count_if(~F.col("feedback_boolean"))
    agg = rec.groupBy("pims", "service_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("feedback_score_1").alias("rated"),
        F.avg("feedback_score_1").alias("mean_score_1"),
        up.alias("thumbs_up"),
        down.alias("thumbs_down"),
    )
    share = F.when(F.col("thumbs_up") + F.col("thumbs_down") > 0, F.col("thumbs_up") / (F.col("thumbs_up") + F.col("thumbs_down")))
    return agg.withColumn("up_share", share)


FEEDBACK_SCORE_SUMMARY_SQL = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feedback_id ORDER BY ingested_at) AS rn FROM feedback) WHERE rn = 1
)
SELECT pims, service_name, count(*) AS records, count(feedback_score_1) AS rated, avg(feedback_score_1) AS mean_score_1,
  count(*) FILTER (WHERE feedback_boolean) AS thumbs_up, count(*) FILTER (WHERE NOT feedback_boolean) AS thumbs_down,
  CASE WHEN count(*) FILTER (WHERE feedback_boolean IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE feedback_boolean)) / (count(*) FILTER (WHERE feedback_boolean IS NOT NULL)) END AS up_share
FROM rec GROUP BY pims, service_name
"""


def feedback_rate_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged traces per serving endpoint that some feedback row names."""
    tables = TableSet(spark, data_dir)
    tr = tables.traces().where(non_empty(F.col("trace_id")))
    latest = tr.groupBy("trace_id").agg(F.max(F.struct("arrived_at", "endpoint")).alias("l")).select(
        "trace_id", F.col("l.endpoint").alias("endpoint")
    )
    named = tables.feedback().select("trace_id").where(F.col("trace_id").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = latest.join(named, "trace_id", "left")
    agg = joined.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("traces"), F.count_if(F.col("_hit").isNotNull()).alias("with_feedback")
    )
    return agg.withColumn("share", F.col("with_feedback") / F.col("traces"))


FEEDBACK_RATE_BY_ENDPOINT_SQL = """
WITH t AS (
  SELECT trace_id, endpoint FROM (
    SELECT trace_id, endpoint, row_number() OVER (PARTITION BY trace_id ORDER BY arrived_at DESC, endpoint DESC) rn
    FROM traces WHERE trace_id IS NOT NULL AND trace_id <> '') WHERE rn = 1
)
SELECT endpoint, count(*) AS traces,
  count(*) FILTER (WHERE trace_id IN (SELECT trace_id FROM feedback WHERE trace_id IS NOT NULL)) AS with_feedback,
  (count(*) FILTER (WHERE trace_id IN (SELECT trace_id FROM feedback WHERE trace_id IS NOT NULL))) / count(*) AS share
FROM t GROUP BY endpoint
"""


def peak_rate_by_ip(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Per client address: requests and the peak count inside any trailing window."""
    req = TableSet(spark, data_dir).requests().select(ip_key(F.col("client_ip")).alias("ip_key"), "received_at")
    counted = trailing_window(req, ["ip_key"], "received_at", window_seconds * 1_000_000, "count", "_in_window")
    return counted.groupBy("ip_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("_in_window").alias("peak_60s"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


PEAK_RATE_BY_IP_SQL = """
WITH r AS (SELECT 'ip:' || coalesce(client_ip, 'unknown') AS ip_key, received_at FROM requests),
c AS (SELECT ip_key, received_at, count(*) OVER (PARTITION BY ip_key ORDER BY received_at
        RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) AS n FROM r)
SELECT ip_key, count(*) AS requests, max(n) AS peak_60s, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM c GROUP BY ip_key
"""


def client_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address: requests repeating byte for byte an earlier body of the same address.

    The body is reduced to its SHA-256 before the shuffle; the distinct count
    per (address, body) aggregates partially, so a hot address is not one task.
    """
    req = TableSet(spark, data_dir).requests().select(
        ip_key(F.col("client_ip")).alias("ip_key"), F.sha2(F.col("body"), 256).alias("body_sha")
    )
    per_body = req.groupBy("ip_key", "body_sha").agg(F.count(F.lit(1)).alias("n"))
    agg = per_body.groupBy("ip_key").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("distinct_bodies"))
    return agg.select(
        "ip_key",
        F.col("requests").cast("bigint").alias("requests"),
        (F.col("requests") - F.col("distinct_bodies")).cast("bigint").alias("retries"),
        F.col("distinct_bodies").cast("bigint").alias("distinct_bodies"),
        ((F.col("requests") - F.col("distinct_bodies")) / F.col("requests")).alias("retry_share"),
    )


CLIENT_RETRY_REPORT_SQL = """
SELECT 'ip:' || coalesce(client_ip, 'unknown') AS ip_key, count(*) AS requests,
  count(*) - count(DISTINCT body) AS retries, count(DISTINCT body) AS distinct_bodies,
  (count(*) - count(DISTINCT body)) / count(*) AS retry_share
FROM requests GROUP BY 1
"""


def orphan_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feedback naming a trace ID neither the index nor the trace log has seen, per product."""
    tables = TableSet(spark, data_dir)
    seen = tables.trace_index().select("trace_id").unionByName(tables.traces().select("trace_id")).where(
        F.col("trace_id").isNotNull()
    ).distinct()
    orphans = tables.feedback().where(non_empty(F.col("trace_id"))).join(seen, "trace_id", "left_anti")
    return orphans.groupBy("pims").agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.countDistinct("feedback_id").alias("orphan_ids"),
        F.count_if(F.col("link_mode").isin(*LINKED_BY_TRACKING)).alias("linked_by_tracking"),
    )


ORPHAN_FEEDBACK_SQL = """
SELECT pims, count(*) AS orphan_rows, count(DISTINCT feedback_id) AS orphan_ids,
  count(*) FILTER (WHERE link_mode IN ('tracking_id_exact_match', 'tracking_id_recent_match')) AS linked_by_tracking
FROM feedback WHERE trace_id IS NOT NULL AND trace_id <> ''
  AND trace_id NOT IN (SELECT trace_id FROM trace_index WHERE trace_id IS NOT NULL)
  AND trace_id NOT IN (SELECT trace_id FROM traces WHERE trace_id IS NOT NULL)
GROUP BY pims
"""


def late_trace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlinked feedback whose named trace is in the log: when the trace first arrived."""
    tables = TableSet(spark, data_dir)
    fb = tables.feedback()
    first = tables.traces().where(F.col("trace_id").isNotNull()).groupBy("trace_id").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    # Qualifying IDs: an unlinked row naming a trace the log carries.
    hits = (
        fb.where((F.col("link_mode") == "no_match") & non_empty(F.col("trace_id")))
        .join(first, "trace_id", "inner")
        .groupBy("feedback_id")
        .agg(F.min("first_arrival").alias("first_arrival"))
    )
    # Time and product come from the earliest of all rows of the ID.
    per_id = fb.join(hits.select("feedback_id"), "feedback_id", "left_semi").groupBy("feedback_id").agg(
        F.min(F.struct("ingested_at", "pims")).alias("r")
    ).select("feedback_id", "r.*")
    joined = per_id.join(hits, "feedback_id", "inner")
    lag = (F.unix_micros(F.col("first_arrival")) - F.unix_micros(F.col("ingested_at"))) / F.lit(1_000_000.0)
    return joined.select("feedback_id", "pims", "ingested_at", "first_arrival", lag.alias("lag_seconds"))


LATE_TRACE_REPORT_SQL = """
WITH t AS (SELECT trace_id, min(arrived_at) AS first_arrival FROM traces WHERE trace_id IS NOT NULL GROUP BY trace_id),
h AS (
  SELECT f.feedback_id, min(t.first_arrival) AS first_arrival
  FROM feedback f JOIN t ON f.trace_id = t.trace_id
  WHERE f.link_mode = 'no_match' AND f.trace_id <> '' GROUP BY f.feedback_id
), a AS (
  SELECT feedback_id, min(ingested_at) AS ingested_at, arg_min(pims, ingested_at) AS pims
  FROM feedback WHERE feedback_id IN (SELECT feedback_id FROM h) GROUP BY feedback_id
)
SELECT a.feedback_id, a.pims, a.ingested_at, h.first_arrival,
  (epoch_us(h.first_arrival) - epoch_us(a.ingested_at)) / 1000000.0 AS lag_seconds
FROM a JOIN h USING (feedback_id)
"""


def feedback_delay_by_pims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from the linked trace to the feedback, per product: median, max, negatives."""
    tables = TableSet(spark, data_dir)
    fb = tables.feedback().where(F.col("link_mode").isin(*LINKED_MODES))
    per_id = fb.groupBy("feedback_id").agg(
        F.min(F.struct("ingested_at", "pims", "link_target_trace_id")).alias("r")
    ).select("feedback_id", "r.*")
    times = tables.trace_index().groupBy("trace_id").agg(F.max("request_time").alias("trace_time")).where(
        F.col("trace_time").isNotNull()
    )
    joined = per_id.join(times, per_id["link_target_trace_id"] == times["trace_id"], "inner")
    delay = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("trace_time"))) / F.lit(1_000_000.0)
    rows = joined.select("pims", delay.alias("delay"))
    # The lower median is an exact order statistic: percentile_disc picks an element.
    return rows.groupBy("pims").agg(
        F.count(F.lit(1)).alias("records"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") < 0).alias("negative_delays"),
    )


FEEDBACK_DELAY_BY_PIMS_SQL = """
WITH f AS (
  SELECT feedback_id, min(ingested_at) AS ingested_at, arg_min(pims, ingested_at) AS pims,
         arg_min(link_target_trace_id, ingested_at) AS target
  FROM feedback WHERE link_mode IN ('trace_id_match', 'tracking_id_exact_match', 'tracking_id_recent_match') GROUP BY feedback_id
), t AS (SELECT trace_id, max(request_time) AS trace_time FROM trace_index GROUP BY trace_id HAVING max(request_time) IS NOT NULL),
d AS (SELECT f.pims, (epoch_us(f.ingested_at) - epoch_us(t.trace_time)) / 1000000.0 AS delay FROM f JOIN t ON f.target = t.trace_id),
r AS (SELECT pims, delay, row_number() OVER (PARTITION BY pims ORDER BY delay) AS k, count(*) OVER (PARTITION BY pims) AS n FROM d)
SELECT pims, max(n) AS records, max(delay) FILTER (WHERE k = CAST(ceil(n / 2.0) AS BIGINT)) AS median_delay, max(delay) AS max_delay,
  count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM r GROUP BY pims
"""


def distinct_raters_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per product and UTC day from mergeable HLL sketches.

    The sketch keeps small cardinalities as exact coupon lists, and at
    ``lg_k`` 14 its relative standard error is under 1%. Per-day sketches can
    be stored and unioned for any date range.
    """
    fb = TableSet(spark, data_dir).feedback()
    rater = F.when(non_empty(F.col("user_id")), F.col("user_id"))
    sketches = fb.groupBy("pims", utc_date(F.col("ingested_at")).alias("day")).agg(
        F.hll_sketch_agg(rater, lg_k).alias("sketch")
    )
    return sketches.select("pims", "day", F.hll_sketch_estimate("sketch").cast("bigint").alias("raters"))


def stored_tracking_repeats(spark: SparkSession, data_dir: str, window_seconds: int = 3600) -> DataFrame:
    """Stored rows repeating an earlier row's tracking ID and product inside the window.

    A row with a user is repeated only by the same user's rows; a row without
    one by anybody's.
    """
    fb = TableSet(spark, data_dir).feedback().select("feedback_id", "ingested_at", "tracking_id", "pims", "user_id")
    w = window_seconds * 1_000_000
    anyone = trailing_window(fb, ["tracking_id", "pims"], "ingested_at", w, "latest", "_prev_any")
    same_user = trailing_window(anyone, ["tracking_id", "pims", "user_id"], "ingested_at", w, "latest", "_prev_user")
    repeat = F.when(non_empty(F.col("user_id")), F.col("_prev_user").isNotNull()).otherwise(F.col("_prev_any").isNotNull())
    return same_user.select("feedback_id", "ingested_at", F.coalesce(repeat, F.lit(False)).alias("repeat"))


STORED_TRACKING_REPEATS_SQL = """
SELECT r.feedback_id, r.ingested_at,
  EXISTS (SELECT 1 FROM feedback s WHERE s.tracking_id = r.tracking_id AND s.pims = r.pims
          AND s.ingested_at >= r.ingested_at - INTERVAL 3600 SECOND AND s.ingested_at < r.ingested_at
          AND (r.user_id IS NULL OR r.user_id = '' OR s.user_id = r.user_id)) AS repeat
FROM feedback r
"""


def unlinked_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why stored feedback is unlinked: per product and link reason, rows and usable keys.

    Separates feedback that can never link (no key at all) from feedback
    waiting for a trace (a trace or tracking ID is present).
    """
    fb = TableSet(spark, data_dir).feedback().where(F.col("link_mode") == "no_match")
    return fb.groupBy("pims", "link_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("feedback_id").alias("feedback_ids"),
        F.count_if(non_empty(F.col("trace_id"))).alias("with_trace_id"),
        F.count_if(non_empty(F.col("tracking_id"))).alias("with_tracking_id"),
        F.count_if(~non_empty(F.col("trace_id")) & ~non_empty(F.col("tracking_id"))).alias("without_keys"),
    )


UNLINKED_REASONS_SQL = """
SELECT pims, link_reason, count(*) AS rows, count(DISTINCT feedback_id) AS feedback_ids,
  count(*) FILTER (WHERE trace_id IS NOT NULL AND trace_id <> '') AS with_trace_id,
  count(*) FILTER (WHERE tracking_id IS NOT NULL AND tracking_id <> '') AS with_tracking_id,
  count(*) FILTER (WHERE (trace_id IS NULL OR trace_id = '') AND (tracking_id IS NULL OR tracking_id = '')) AS without_keys
FROM feedback WHERE link_mode = 'no_match' GROUP BY pims, link_reason
"""


def trace_arrival_lag(spark: SparkSession, data_dir: str, lookback_hours: int = 168) -> DataFrame:
    """How late traces reach the log, per endpoint, to size the relink lookbacks.

    Per endpoint, over trace rows with a request time: rows, the lower median
    and the maximum of arrived_at minus request_time in seconds, and the rows
    arriving later than ``lookback_hours`` after their request.
    """
    tr = TableSet(spark, data_dir).traces().where(F.col("request_time").isNotNull())
    lag = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("request_time"))) / F.lit(1_000_000.0)
    rows = tr.select("endpoint", lag.alias("lag"))
    return rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").alias("median_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > F.lit(lookback_hours * 3600.0)).alias("beyond_lookback"),
    )


TRACE_ARRIVAL_LAG_SQL = """
WITH d AS (SELECT endpoint, (epoch_us(arrived_at) - epoch_us(request_time)) / 1000000.0 AS lag
           FROM traces WHERE request_time IS NOT NULL),
r AS (SELECT endpoint, lag, row_number() OVER (PARTITION BY endpoint ORDER BY lag) AS k, count(*) OVER (PARTITION BY endpoint) AS n FROM d)
SELECT endpoint, max(n) AS rows, max(lag) FILTER (WHERE k = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag, max(lag) AS max_lag,
  count(*) FILTER (WHERE lag > 168 * 3600.0) AS beyond_lookback
FROM r GROUP BY endpoint
"""


def endpoint_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per serving endpoint and UTC day of the inference call.

    A rating belongs to the trace it names, or to its stored link target when
    the log does not know that trace. Repeats of one rating count once.
    """
    tables = TableSet(spark, data_dir)
    last = F.max(F.struct("arrived_at", "endpoint", "request_time")).alias("last")
    traces = tables.traces().where(non_empty(F.col("trace_id"))).groupBy("trace_id").agg(last)
    own = traces.select(F.col("trace_id").alias("own_id"), F.col("last").alias("own"))
    linked = traces.select(F.col("trace_id").alias("linked_id"), F.col("last").alias("linked"))
    fb = tables.feedback().select("feedback_id", "trace_id", "link_target_trace_id", "feedback_score_1", "feedback_boolean")
    found = fb.join(own, F.col("trace_id") == F.col("own_id"), "left")
    target = F.when(F.col("own_id").isNull(), F.col("link_target_trace_id"))
    found = found.join(linked, target == F.col("linked_id"), "left").select(
        "feedback_id", "feedback_score_1", "feedback_boolean",
        F.coalesce("own_id", "linked_id").alias("trace"), F.coalesce("own", "linked").alias("call"),
    )
    ratings = found.where(F.col("trace").isNotNull()).distinct()
    up, down = F.count_if(F.col("feedback_boolean")), F.count_if(~F.col("feedback_boolean"))
    return ratings.groupBy(F.col("call.endpoint").alias("endpoint"), utc_date(F.col("call.request_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("feedback_score_1").alias("rated"),
        F.avg("feedback_score_1").alias("mean_score_1"),
        up.alias("thumbs_up"),
        down.alias("thumbs_down"),
        F.try_divide(up, up + down).alias("up_share"),
    )


ENDPOINT_RATING_TREND_SQL = """
WITH t AS (
  SELECT trace_id, endpoint, request_time FROM traces WHERE trace_id <> '' QUALIFY row_number() OVER (
    PARTITION BY trace_id ORDER BY arrived_at DESC, endpoint DESC, request_time DESC NULLS LAST) = 1
), r AS (
  SELECT DISTINCT f.feedback_id, coalesce(a.trace_id, b.trace_id) AS trace_id, f.feedback_score_1, f.feedback_boolean
  FROM feedback f LEFT JOIN t a ON f.trace_id = a.trace_id LEFT JOIN t b ON f.link_target_trace_id = b.trace_id
)
SELECT endpoint, CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records, count(feedback_score_1) AS rated,
  avg(feedback_score_1) AS mean_score_1, count(*) FILTER (WHERE feedback_boolean) AS thumbs_up,
  count(*) FILTER (WHERE NOT feedback_boolean) AS thumbs_down,
  count(*) FILTER (WHERE feedback_boolean) / nullif(count(feedback_boolean), 0) AS up_share
FROM r JOIN t USING (trace_id) GROUP BY 1, 2
"""
