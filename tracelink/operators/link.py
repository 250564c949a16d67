"""The link cascade: attribute each feedback row to a trace.

A record links by trace ID when the trace is known, else to the latest trace
sharing its tracking ID, else not at all. "Latest" is global: a trace later
than the feedback may win. All comparisons are exact (case and trailing
spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelink.functions.keys import latest_key, link_mode_for_count, non_empty
from tracelink.operators.traces import tracking_candidates

LINK_MODES = ["trace_id_match", "tracking_id_exact_match", "tracking_id_recent_match", "no_match"]


def link_cascade(feedback: DataFrame, index: DataFrame | None) -> DataFrame:
    """Add link_mode, link_target_trace_id, link_match_count, link_reason to every row.

    ``feedback`` needs ``trace_id`` and ``tracking_id``; stored link columns, if
    any, are replaced. ``index`` is any index-shaped frame (trace_id,
    tracking_id, request_time); ``None`` means no trace table is configured.
    Joins are to one row per key, so feedback rows are never multiplied.
    """
    link_cols = ["link_mode", "link_target_trace_id", "link_match_count", "link_reason"]
    base = feedback.drop(*[c for c in link_cols if c in feedback.columns])
    has_trace = non_empty(F.col("trace_id"))
    has_tracking = non_empty(F.col("tracking_id"))

    if index is None:
        reason = F.when(has_trace, F.lit("trace_table_unconfigured")).when(
            ~has_tracking, F.lit("missing_tracking_id")
        ).otherwise(F.lit("trace_table_unconfigured"))
        return base.select(
            "*",
            F.lit("no_match").alias("link_mode"),
            F.lit(None).cast("string").alias("link_target_trace_id"),
            F.lit(0).alias("link_match_count"),
            reason.alias("link_reason"),
        )

    known = index.select("trace_id").where(non_empty(F.col("trace_id"))).distinct().select(
        F.col("trace_id").alias("_known_trace_id")
    )
    cands = tracking_candidates(index).select(
        F.col("tracking_id").alias("_cand_key"),
        F.col("match_count").alias("_cand_count"),
        F.col("latest_trace_id").alias("_cand_target"),
    )
    # Rows without a trace ID match nothing here; a key of their own keeps them out of one common partition.
    probe = F.when(has_trace, base["trace_id"]).otherwise(F.concat(F.lit("no trace "), base["tracking_id"]))
    joined = base.join(known, probe == known["_known_trace_id"], "left").join(
        cands, F.col("tracking_id") == F.col("_cand_key"), "left"
    )
    by_trace = has_trace & F.col("_known_trace_id").isNotNull()
    count = F.coalesce(F.col("_cand_count"), F.lit(0))
    by_tracking = (count > 0) & non_empty(F.col("_cand_target"))

    mode = (
        F.when(by_trace, F.lit("trace_id_match"))
        .when(~has_tracking, F.lit("no_match"))
        .when(by_tracking, link_mode_for_count(count))
        .otherwise(F.lit("no_match"))
    )
    target = F.when(by_trace, F.col("trace_id")).when(has_tracking & by_tracking, F.col("_cand_target"))
    match_count = (
        F.when(by_trace, F.lit(1)).when(has_tracking & by_tracking, count).otherwise(F.lit(0)).cast("int")
    )
    reason = (
        F.when(by_trace, F.lit("trace_id_verified"))
        .when(~has_tracking, F.lit("missing_tracking_id"))
        .when(by_tracking, F.lit("tracking_id_match"))
        .otherwise(F.lit("no_match"))
    )
    return joined.select(
        *[base[c] for c in base.columns],
        mode.alias("link_mode"),
        target.alias("link_target_trace_id"),
        match_count.alias("link_match_count"),
        reason.alias("link_reason"),
    )


LINK_CASCADE_SQL = """
WITH known AS (SELECT DISTINCT trace_id FROM trace_index WHERE trace_id <> ''),
cand AS (
  SELECT tracking_id, count(*) AS n,
         arg_max(trace_id, struct_pack(t := coalesce(epoch_us(request_time), -9223372036854775807), id := trace_id)) AS target
  FROM trace_index WHERE tracking_id IS NOT NULL GROUP BY tracking_id
),
j AS (
  SELECT f.feedback_id, f.ingested_at, f.trace_id, f.tracking_id,
         (f.trace_id <> '' AND k.trace_id IS NOT NULL) AS by_trace,
         coalesce(c.n, 0) AS n, c.target
  FROM feedback f LEFT JOIN known k ON f.trace_id = k.trace_id
  LEFT JOIN cand c ON f.tracking_id = c.tracking_id
)
SELECT feedback_id, ingested_at,
  CASE WHEN by_trace THEN 'trace_id_match'
       WHEN tracking_id IS NULL OR tracking_id = '' THEN 'no_match'
       WHEN n > 0 AND target IS NOT NULL AND target <> '' THEN
         CASE WHEN n = 1 THEN 'tracking_id_exact_match' ELSE 'tracking_id_recent_match' END
       ELSE 'no_match' END AS link_mode,
  CASE WHEN by_trace THEN trace_id
       WHEN tracking_id IS NULL OR tracking_id = '' THEN NULL
       WHEN n > 0 AND target IS NOT NULL AND target <> '' THEN target END AS link_target_trace_id,
  CAST(CASE WHEN by_trace THEN 1
       WHEN tracking_id IS NULL OR tracking_id = '' THEN 0
       WHEN n > 0 AND target IS NOT NULL AND target <> '' THEN n ELSE 0 END AS INTEGER) AS link_match_count,
  CASE WHEN by_trace THEN 'trace_id_verified'
       WHEN tracking_id IS NULL OR tracking_id = '' THEN 'missing_tracking_id'
       WHEN n > 0 AND target IS NOT NULL AND target <> '' THEN 'tracking_id_match'
       ELSE 'no_match' END AS link_reason
FROM j
"""


def link_feedback(feedback: DataFrame, index: DataFrame) -> DataFrame:
    """The cascade's result per stored feedback row: key and the four link columns."""
    return link_cascade(feedback.select("feedback_id", "ingested_at", "trace_id", "tracking_id"), index).select(
        "feedback_id", "ingested_at", "link_mode", "link_target_trace_id", "link_match_count", "link_reason"
    )


def link_mode_counts(linked: DataFrame) -> DataFrame:
    """Rows per link mode, all four modes present (0 when none)."""
    modes = linked.sparkSession.createDataFrame([(m,) for m in LINK_MODES], "link_mode string")
    counts = linked.groupBy("link_mode").agg(F.count(F.lit(1)).alias("submissions"))
    return modes.join(counts, "link_mode", "left").select(
        "link_mode", F.coalesce(F.col("submissions"), F.lit(0)).cast("bigint").alias("submissions")
    )


LINK_MODE_COUNTS_SQL = (
    "WITH l AS (" + LINK_CASCADE_SQL + """)
SELECT m.link_mode, count(l.link_mode) AS submissions
FROM (VALUES ('trace_id_match'), ('tracking_id_exact_match'), ('tracking_id_recent_match'), ('no_match')) m(link_mode)
LEFT JOIN l ON l.link_mode = m.link_mode GROUP BY m.link_mode
"""
)


def link_as_seen(rows: DataFrame, traces: DataFrame) -> DataFrame:
    """Link rows (request_seq, received_at, trace_id, tracking_id) to the traces that had arrived by then.

    Only ``tags['tracking_id']`` counts as a trace's key. Counts and latest
    traces up to an instant are those of all earlier hours plus a running one
    within the hour, so a key shared by very many traces is spread over as many
    tasks as it has hours.
    """
    first_seen = traces.where(non_empty(F.col("trace_id"))).groupBy("trace_id").agg(F.min("arrived_at").alias("first_seen"))
    key = F.try_element_at("tags", F.lit("tracking_id"))
    hour = F.floor(F.unix_micros("at") / 3_600_000_000).alias("hour")
    tagged = traces.select(key.alias("tracking_id"), F.col("arrived_at").alias("at"), latest_key(F.col("request_time"), F.col("trace_id")).alias("trace"))
    tagged = tagged.join(rows.select("tracking_id").distinct(), "tracking_id", "left_semi")
    asked = rows.select("tracking_id", F.col("received_at").alias("at"), "request_seq", F.col("trace_id").alias("own_trace"))
    events = tagged.unionByName(asked, allowMissingColumns=True).select("*", hour)

    earlier = Window.partitionBy("tracking_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("tracking_id", "hour").agg(F.count("trace").alias("n"), F.max("trace").alias("latest"))
    hours = hours.select("tracking_id", "hour", F.sum("n").over(earlier).alias("n_before"), F.max("latest").over(earlier).alias("latest_before"))
    so_far = Window.partitionBy("tracking_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.select("*", F.count("trace").over(so_far).alias("n"), F.max("trace").over(so_far).alias("latest"))
    seen = seen.where(F.col("request_seq").isNotNull()).join(hours, ["tracking_id", "hour"])
    seen = seen.join(first_seen, seen["own_trace"] == first_seen["trace_id"], "left")

    by_trace = F.coalesce(F.col("first_seen") <= F.col("at"), F.lit(False))
    count = F.col("n") + F.coalesce("n_before", F.lit(0))
    target = F.greatest("latest", "latest_before")["id"]
    by_tracking = (count > 0) & non_empty(target)
    return seen.select(
        "request_seq",
        F.when(by_trace, "trace_id_match").when(by_tracking, link_mode_for_count(count)).otherwise("no_match").alias("link_mode"),
        F.when(by_trace, F.col("own_trace")).when(by_tracking, target).alias("link_target_trace_id"),
        F.when(by_trace, 1).when(by_tracking, count).otherwise(0).cast("int").alias("link_match_count"),
        F.when(by_trace, "trace_id_verified").when(by_tracking, "tracking_id_match").otherwise("no_match").alias("link_reason"),
    )


def link_drift(feedback: DataFrame, index: DataFrame) -> DataFrame:
    """Feedback rows per stored link mode and the mode that ``index`` gives today; ``same_target`` counts unchanged targets."""
    stored = feedback.select("trace_id", "tracking_id", F.col("link_mode").alias("stored_mode"), F.col("link_target_trace_id").alias("stored_target"))
    same = F.col("stored_target").eqNullSafe(F.col("link_target_trace_id"))
    return link_cascade(stored, index).groupBy("stored_mode", F.col("link_mode").alias("current_mode")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(same).alias("same_target")
    )


LINK_DRIFT_SQL = """
WITH b AS (
  SELECT trace_id, coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS tracking_id, request_time
  FROM traces WHERE trace_id IS NOT NULL
), d AS (
  SELECT trace_id, tracking_id, request_time FROM b QUALIFY row_number() OVER (
    PARTITION BY trace_id ORDER BY request_time DESC NULLS LAST, tracking_id DESC NULLS LAST) = 1
), today AS (
  SELECT trace_id, tracking_id, request_time FROM trace_index WHERE trace_id NOT IN (SELECT trace_id FROM d)
  UNION ALL SELECT * FROM d
), latest AS (
  SELECT tracking_id, trace_id, count(*) OVER (PARTITION BY tracking_id) AS n FROM today WHERE tracking_id <> ''
  QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY request_time DESC NULLS LAST, trace_id DESC NULLS LAST) = 1
), linked AS (
  SELECT f.link_mode AS stored_mode, f.link_target_trace_id AS stored_target,
    CASE WHEN k.trace_id IS NOT NULL THEN 'trace_id_match' WHEN l.trace_id <> '' AND l.n = 1 THEN 'tracking_id_exact_match'
         WHEN l.trace_id <> '' THEN 'tracking_id_recent_match' ELSE 'no_match' END AS current_mode,
    coalesce(k.trace_id, nullif(l.trace_id, '')) AS target
  FROM feedback f LEFT JOIN (SELECT DISTINCT trace_id FROM today WHERE trace_id <> '') k ON f.trace_id = k.trace_id
  LEFT JOIN latest l ON f.tracking_id = l.tracking_id
)
SELECT stored_mode, current_mode, count(*) AS submissions,
       count(*) FILTER (WHERE stored_target IS NOT DISTINCT FROM target) AS same_target
FROM linked GROUP BY ALL
"""
