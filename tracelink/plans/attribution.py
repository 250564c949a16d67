"""The published feedback table with the inference call behind each rating, and reports over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.operators import traces as T
from tracelink.operators.intake import one_per_payload
from tracelink.operators.link import link_cascade
from tracelink.session import scratch_path, written
from tracelink.sources.tables import TableSet


def call_details(traces: DataFrame) -> DataFrame:
    """Endpoint, latency and model version of each trace_id, from the row that arrived last."""
    version = F.try_element_at("trace_metadata", F.lit("model_version")).alias("model_version")
    latest = F.max(F.struct("arrived_at", "endpoint", "latency_ms", version)).alias("call")
    calls = traces.where("trace_id IS NOT NULL").groupBy("trace_id").agg(latest)
    return calls.select("trace_id", "call.endpoint", "call.model_version", "call.latency_ms")


def attribute(feedback: DataFrame, index: DataFrame, traces: DataFrame) -> DataFrame:
    """Each payload's ratings with the call that ``index`` links it to; unlinked feedback has NULLs there."""
    kept = [
        "payload_hash", "feedback_id", "pims", "ingested_at", "feedback_boolean", "feedback_score_1", "feedback_score_2",
    ]
    linked = link_cascade(one_per_payload(feedback).select(*kept, "trace_id", "tracking_id"), index)
    times = index.groupBy("trace_id").agg(F.max("request_time").alias("request_time"))
    calls = times.join(call_details(traces), "trace_id", "full").withColumnRenamed("trace_id", "call_id")
    # Unlinked rows match nothing; a key of their own keeps them out of one common partition.
    target = F.coalesce("link_target_trace_id", F.concat(F.lit("no call "), "payload_hash"))
    return linked.join(calls, target == F.col("call_id"), "left").select(
        *kept, "link_mode", F.col("link_target_trace_id").alias("trace_id"), "request_time", "endpoint", "model_version", "latency_ms"
    )


def attributed_feedback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table analysts read: each payload's ratings with the inference call that it rates.

    Links are made anew, against the trace index with the whole trace log
    upserted. ``out_dir`` defaults to a new folder below the checkpoint folder.
    """
    tables = TableSet(spark, data_dir)
    batch = T.dedupe_batch(T.normalize_traces(tables.traces()))
    index = written(T.upsert_index(tables.trace_index(), batch))  # read three times
    path = out_dir or scratch_path(spark, "attributed_feedback")
    attribute(tables.feedback(), index, tables.traces()).write.parquet(path)
    return spark.read.parquet(path)


def _rated(attributed: DataFrame, *needed: str) -> DataFrame:
    """Rows with all the ``needed`` columns and a finite first score."""
    score = F.col("feedback_score_1")
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) != float("inf"))
    return attributed.where(finite).dropna(subset=list(needed)).select(*needed, score.alias("score"))


def compare_versions(attributed: DataFrame) -> DataFrame:
    """Ratings of each model version beside those of all other versions of its endpoint, with Welch's statistic.

    One aggregate reduces the ratings to a row per version. The other
    versions' figures are sums of those rows before and after a version, so
    that no large sum is subtracted from another.
    """
    score = F.col("score")
    versions = _rated(attributed, "endpoint", "model_version").groupBy("endpoint", "model_version").agg(
        F.count(score).alias("rated"),
        F.avg(score).alias("mean_score"),
        F.coalesce(F.var_pop(score) * F.count(score), F.lit(0.0)).alias("spread"),
        F.min(score).alias("low"),
        F.max(score).alias("high"),
    )
    endpoint = Window.partitionBy("endpoint")
    sides = [endpoint.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("model_version"), F.desc("model_version"))]

    def others(value: Column) -> Column:
        return sum(F.coalesce(F.sum(value).over(side), F.lit(0)) for side in sides)

    # Means are taken as distances from the endpoint's own mean, which keeps the squares small.
    centre = F.sum(F.col("mean_score") * F.col("rated")).over(endpoint) / F.sum("rated").over(endpoint)
    rows = versions.withColumn("centre", centre).withColumn("off", F.col("mean_score") - F.col("centre"))
    rows = rows.select(
        "*",
        others(F.col("rated")).alias("others_rated"),
        others(F.col("off") * F.col("rated")).alias("others_off"),
        others(F.col("spread") + F.col("off") * F.col("off") * F.col("rated")).alias("others_square"),
        F.least(*[F.min("low").over(s) for s in sides]).alias("others_low"),
        F.greatest(*[F.max("high").over(s) for s in sides]).alias("others_high"),
    )
    n, m = F.col("rated"), F.col("others_rated")
    others_mean = F.when(m > 0, F.col("centre") + F.try_divide("others_off", m))
    own = F.when(F.col("low") == F.col("high"), 0.0).otherwise(F.try_divide("spread", n - 1))
    rest = F.col("others_square") - F.try_divide(F.col("others_off") * F.col("others_off"), m)
    rest = F.when(F.col("others_low") == F.col("others_high"), 0.0).otherwise(F.try_divide(rest, m - 1))
    difference = F.col("mean_score") - others_mean
    error = F.sqrt(own / n + F.try_divide(rest, m))
    return rows.select(
        "endpoint", "model_version", "rated", "mean_score", "others_rated", others_mean.alias("others_mean"),
        difference.alias("difference"), F.when((n > 1) & (m > 1), F.try_divide(difference, error)).alias("z"),
    )


def release_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model versions are rated worse or better than the other versions of their endpoint."""
    return compare_versions(attributed_feedback(spark, data_dir))


RELEASE_REGRESSIONS_SQL = """
WITH r AS (
  SELECT endpoint, model_version, feedback_score_1 AS s FROM attributed
  WHERE endpoint IS NOT NULL AND model_version IS NOT NULL AND isfinite(feedback_score_1)
), p AS (
  SELECT v.endpoint, v.model_version,
    count(*) FILTER (WHERE r.model_version = v.model_version) AS rated,
    avg(s) FILTER (WHERE r.model_version = v.model_version) AS mean_score,
    var_samp(s) FILTER (WHERE r.model_version = v.model_version) AS v1,
    count(*) FILTER (WHERE r.model_version <> v.model_version) AS others_rated,
    avg(s) FILTER (WHERE r.model_version <> v.model_version) AS others_mean,
    var_samp(s) FILTER (WHERE r.model_version <> v.model_version) AS v2
  FROM (SELECT DISTINCT endpoint, model_version FROM r) v JOIN r USING (endpoint) GROUP BY ALL
)
SELECT endpoint, model_version, rated, mean_score, others_rated, others_mean, mean_score - others_mean AS difference,
  CASE WHEN rated > 1 AND others_rated > 1 AND v1 + v2 > 0
    THEN (mean_score - others_mean) / sqrt(v1 / rated + v2 / others_rated) END AS z
FROM p
"""


def compare_latencies(attributed: DataFrame) -> DataFrame:
    """Median latency, ratings of faster and slower answers, and Spearman's coefficient, per endpoint.

    Ratings are first counted per endpoint, latency and score. Ranks come
    from running totals over the distinct latencies and scores of an
    endpoint, so no task sorts all ratings of a busy one.
    """
    cells = _rated(attributed, "endpoint", "latency_ms").groupBy("endpoint", "latency_ms", "score").agg(F.count(F.lit(1)).alias("n"))
    cells = written(cells)  # read three times

    def ranks(value: str) -> DataFrame:
        """Each distinct value with the number of rows up to it, and the mean rank that its rows share."""
        upto = F.sum("n").over(Window.partitionBy("endpoint").orderBy(value))
        counts = cells.groupBy("endpoint", value).agg(F.sum("n").alias("n")).withColumn("upto", upto)
        return counts.select("endpoint", value, F.col("upto").alias(f"{value}_upto"), (F.col("upto") - (F.col("n") - 1) / 2).alias(f"{value}_rank"))

    totals = cells.groupBy("endpoint").agg(F.sum("n").alias("rated"))
    rows = cells.join(ranks("latency_ms"), ["endpoint", "latency_ms"]).join(ranks("score"), ["endpoint", "score"]).join(totals, "endpoint")
    n, middle = F.col("n"), (F.col("rated") + 1) / 2
    # The median is the first latency that half of the rows, rounded up, do not exceed.
    medians = rows.where(F.col("latency_ms_upto") * 2 >= F.col("rated")).groupBy("endpoint").agg(F.min("latency_ms").alias("median_latency_ms"))
    rows = rows.join(medians, "endpoint")
    x, y = F.col("latency_ms_rank") - middle, F.col("score_rank") - middle
    fast = F.col("latency_ms") <= F.col("median_latency_ms")

    def mean(rows_of: Column) -> Column:
        return F.try_divide(F.sum(F.when(rows_of, F.col("score") * n)), F.sum(F.when(rows_of, n)))

    return rows.groupBy("endpoint").agg(
        F.sum("n").alias("rated"),
        F.first("median_latency_ms").alias("median_latency_ms"),
        mean(fast).alias("fast_mean"),
        mean(~fast).alias("slow_mean"),
        F.try_divide(F.sum(n * x * y), F.sqrt(F.sum(n * x * x)) * F.sqrt(F.sum(n * y * y))).alias("rank_correlation"),
    )


def slow_answer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether slower answers get worse ratings, per serving endpoint."""
    return compare_latencies(attributed_feedback(spark, data_dir))


SLOW_ANSWER_RATINGS_SQL = """
WITH r AS (
  SELECT endpoint, latency_ms AS l, feedback_score_1 AS s,
    count(*) OVER e AS n,
    row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms) AS k,
    rank() OVER (PARTITION BY endpoint ORDER BY latency_ms) + (count(*) OVER (PARTITION BY endpoint, latency_ms) - 1) / 2 AS x,
    rank() OVER (PARTITION BY endpoint ORDER BY feedback_score_1) + (count(*) OVER (PARTITION BY endpoint, feedback_score_1) - 1) / 2 AS y
  FROM attributed WHERE endpoint IS NOT NULL AND latency_ms IS NOT NULL AND isfinite(feedback_score_1)
  WINDOW e AS (PARTITION BY endpoint)
), m AS (SELECT endpoint, min(l) AS median FROM r WHERE k = (n + 1) // 2 GROUP BY endpoint)
SELECT endpoint, count(*) AS rated, min(median) AS median_latency_ms,
  avg(s) FILTER (WHERE l <= median) AS fast_mean, avg(s) FILTER (WHERE l > median) AS slow_mean,
  CASE WHEN min(l) < max(l) AND min(s) < max(s) THEN corr(x, y) END AS rank_correlation
FROM r JOIN m USING (endpoint) GROUP BY endpoint
"""

ATTRIBUTED_FEEDBACK_SQL = f"""
WITH idx AS ({T.INDEX_UPSERT_SQL}),
f AS (
  SELECT * FROM feedback QUALIFY row_number() OVER (PARTITION BY payload_hash
    ORDER BY link_mode IS NOT DISTINCT FROM 'no_match', ingested_at NULLS FIRST, feedback_id NULLS FIRST) = 1
), cand AS (
  SELECT tracking_id, count(*) AS n,
    arg_max(trace_id, struct_pack(t := coalesce(epoch_us(request_time), -9223372036854775807), id := trace_id)) AS target
  FROM idx WHERE tracking_id <> '' GROUP BY tracking_id
), linked AS (
  SELECT f.*, CASE WHEN f.trace_id <> '' AND f.trace_id IN (SELECT trace_id FROM idx) THEN f.trace_id ELSE nullif(c.target, '') END AS target,
    CASE WHEN f.trace_id <> '' AND f.trace_id IN (SELECT trace_id FROM idx) THEN 'trace_id_match'
      WHEN c.target <> '' AND c.n = 1 THEN 'tracking_id_exact_match'
      WHEN c.target <> '' THEN 'tracking_id_recent_match' ELSE 'no_match' END AS new_mode
  FROM f LEFT JOIN cand c ON f.tracking_id = c.tracking_id
), calls AS (
  SELECT trace_id, endpoint, latency_ms, trace_metadata['model_version'] AS model_version FROM traces
  QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY arrived_at DESC NULLS LAST, endpoint DESC NULLS LAST,
    latency_ms DESC NULLS LAST, trace_metadata['model_version'] DESC NULLS LAST) = 1
), times AS (SELECT trace_id, max(request_time) AS request_time FROM idx GROUP BY trace_id)
SELECT payload_hash, feedback_id, pims, ingested_at, feedback_boolean, feedback_score_1, feedback_score_2, new_mode AS link_mode,
  target AS trace_id, times.request_time, endpoint, model_version, latency_ms
FROM linked LEFT JOIN times ON target = times.trace_id LEFT JOIN calls ON target = calls.trace_id
"""
