"""Trace-side operators: key extraction, normalisation, index upsert, candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink.functions.keys import latest_key, tracking_key


def extract_tracking_keys(traces: DataFrame) -> DataFrame:
    """Every trace row with its tracking key (repeats kept): trace_id, arrived_at, tracking_id."""
    arrived = F.col("arrived_at") if "arrived_at" in traces.columns else F.lit(None).cast("timestamp")
    return traces.select(
        F.col("trace_id"),
        arrived.alias("arrived_at"),
        tracking_key(traces.columns).alias("tracking_id"),
    )


TRACKING_KEY_EXTRACT_SQL = """
SELECT trace_id, arrived_at, coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS tracking_id
FROM traces
"""


def normalize_traces(traces: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Project raw traces to the index shape and drop rows without a trace ID.

    Empty trace IDs and repeated rows are kept. With ``keep_arrival`` the
    ``arrived_at`` column is carried along for arrival-ordered upserts.
    """
    cols = [F.col("trace_id"), tracking_key(traces.columns).alias("tracking_id"), F.col("request_time")]
    if keep_arrival:
        cols.append(F.col("arrived_at"))
    return traces.select(*cols).where(F.col("trace_id").isNotNull())


TRACE_NORMALIZE_SQL = """
SELECT trace_id, coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS tracking_id, request_time
FROM traces WHERE trace_id IS NOT NULL
"""


def dedupe_batch(batch: DataFrame, by_arrival: bool = False) -> DataFrame:
    """One row per trace_id: the greatest (request_time, tracking_id), NULLs lowest.

    With ``by_arrival`` the greatest ``arrived_at`` is compared first, so the
    latest write of a trace wins even when it carries an older time. The
    arg-max is a max over a struct, which aggregates partially before the
    shuffle, so a trace written many times does not skew one task.
    """
    fields = [F.col("request_time").alias("request_time"), F.col("tracking_id").alias("tracking_id")]
    if by_arrival:
        fields = [F.col("arrived_at").alias("arrived_at")] + fields
    best = F.max(F.struct(*fields)).alias("best")
    out = batch.groupBy("trace_id").agg(best)
    cols = [F.col("trace_id"), F.col("best.tracking_id").alias("tracking_id"), F.col("best.request_time").alias("request_time")]
    if by_arrival:
        cols.append(F.col("best.arrived_at").alias("arrived_at"))
    return out.select(*cols)


def upsert_index(index: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a normalised, de-duplicated batch into the index by trace_id.

    Index rows whose trace_id is not in the batch stay unchanged (repeats
    included); batch rows replace all old rows of their trace_id, even with
    NULL values or an older time.
    """
    batch3 = batch.select("trace_id", "tracking_id", "request_time")
    kept = index.select("trace_id", "tracking_id", "request_time").join(
        batch3.select("trace_id"), "trace_id", "left_anti"
    )
    return kept.unionByName(batch3)


INDEX_UPSERT_SQL = """
WITH b AS (
  SELECT trace_id, coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS tracking_id, request_time
  FROM traces WHERE trace_id IS NOT NULL
), d AS (
  SELECT trace_id, tracking_id, request_time FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id
      ORDER BY request_time DESC NULLS LAST, tracking_id DESC NULLS LAST) AS rn FROM b) WHERE rn = 1
)
SELECT trace_id, tracking_id, request_time FROM trace_index WHERE trace_id NOT IN (SELECT trace_id FROM d)
UNION ALL
SELECT trace_id, tracking_id, request_time FROM d
"""


def distinct_tracking_keys(traces: DataFrame) -> DataFrame:
    """Distinct non-NULL tracking keys of trace rows that have a trace ID."""
    return (
        normalize_traces(traces)
        .where(F.col("tracking_id").isNotNull())
        .select("tracking_id")
        .distinct()
    )


DISTINCT_TRACKING_KEYS_SQL = """
SELECT DISTINCT coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS tracking_id
FROM traces WHERE trace_id IS NOT NULL
  AND coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) IS NOT NULL
"""


def tracking_match_count(traces: DataFrame) -> DataFrame:
    """Raw trace rows per ``tags['tracking_id']``, as the ingest-time lookup counts them."""
    if "tags" not in traces.columns:
        return traces.sparkSession.createDataFrame([], "tracking_id string, match_count bigint")
    key = F.try_element_at(F.col("tags"), F.lit("tracking_id"))
    return (
        traces.select(key.alias("tracking_id"))
        .where(F.col("tracking_id").isNotNull())
        .groupBy("tracking_id")
        .agg(F.count(F.lit(1)).alias("match_count"))
    )


TRACKING_MATCH_COUNT_SQL = """
SELECT tags['tracking_id'] AS tracking_id, count(*) AS match_count
FROM traces WHERE tags['tracking_id'] IS NOT NULL GROUP BY 1
"""


def tracking_candidates(index: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per tracking_id of the index: row count and the latest trace.

    Latest means greatest request_time (NULL lowest), then greatest trace_id.
    When ``wanted`` (a one-column frame of keys) is given, only those keys are
    aggregated. Output: tracking_id, match_count, latest_trace_id, latest_time.
    """
    rows = index.where(F.col("tracking_id").isNotNull())
    if wanted is not None:
        rows = rows.join(wanted.select("tracking_id").distinct(), "tracking_id", "left_semi")
    agg = rows.groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("match_count"),
        F.max(latest_key(F.col("request_time"), F.col("trace_id"))).alias("latest"),
    )
    return agg.select(
        "tracking_id",
        "match_count",
        F.col("latest.id").alias("latest_trace_id"),
        F.col("latest.t").alias("latest_time"),
    )


def latest_trace(index: DataFrame) -> DataFrame:
    """Most recent trace per tracking_id of the index."""
    return tracking_candidates(index).select("tracking_id", "latest_trace_id", "latest_time")


LATEST_TRACE_SQL = """
SELECT tracking_id, trace_id AS latest_trace_id, request_time AS latest_time FROM (
  SELECT *, row_number() OVER (PARTITION BY tracking_id
    ORDER BY request_time DESC NULLS LAST, trace_id DESC) AS rn
  FROM trace_index WHERE tracking_id IS NOT NULL) WHERE rn = 1
"""


def trace_fanout(index: DataFrame) -> DataFrame:
    """How many tracking IDs have n traces in the index, per n."""
    per_key = index.where(F.col("tracking_id").isNotNull()).groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("traces_per_key")
    )
    return per_key.groupBy("traces_per_key").agg(F.count(F.lit(1)).alias("tracking_ids"))


TRACKING_FANOUT_SQL = """
SELECT n AS traces_per_key, count(*) AS tracking_ids FROM (
  SELECT tracking_id, count(*) AS n FROM trace_index WHERE tracking_id IS NOT NULL GROUP BY 1) GROUP BY 1
"""


def key_source_conflicts(traces: DataFrame) -> DataFrame:
    """Trace rows where two or more non-NULL tracking-key sources disagree."""
    def src(col_name: str, map_col: bool):
        if col_name not in traces.columns:
            return F.lit(None).cast("string")
        if map_col:
            return F.try_element_at(F.col(col_name), F.lit("tracking_id"))
        return F.col(col_name)

    out = traces.select(
        "trace_id",
        "arrived_at",
        src("tracking_id", False).alias("top_level"),
        src("tags", True).alias("from_tags"),
        src("trace_metadata", True).alias("from_metadata"),
    )
    values = F.array_compact(F.array("top_level", "from_tags", "from_metadata"))
    return out.where(F.size(F.array_distinct(values)) >= 2)


KEY_SOURCE_CONFLICTS_SQL = """
SELECT trace_id, arrived_at, tracking_id AS top_level, tags['tracking_id'] AS from_tags,
       trace_metadata['tracking_id'] AS from_metadata
FROM traces
WHERE (tracking_id IS NOT NULL AND tags['tracking_id'] IS NOT NULL AND tracking_id <> tags['tracking_id'])
   OR (tracking_id IS NOT NULL AND trace_metadata['tracking_id'] IS NOT NULL AND tracking_id <> trace_metadata['tracking_id'])
   OR (tags['tracking_id'] IS NOT NULL AND trace_metadata['tracking_id'] IS NOT NULL
       AND tags['tracking_id'] <> trace_metadata['tracking_id'])
"""


def trace_rewrite_audit(traces: DataFrame, index: DataFrame) -> DataFrame:
    """Trace IDs written with two or more distinct (request_time, tracking_id) versions."""
    rows = normalize_traces(traces, keep_arrival=True)
    versions = rows.groupBy("trace_id", "request_time", "tracking_id").agg(
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival")
    )
    per_trace = versions.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ).where(F.col("versions") >= 2)
    in_index = index.select("trace_id").distinct().withColumn("in_index", F.lit(True))
    return per_trace.join(in_index, "trace_id", "left").select(
        "trace_id", "versions", "first_arrival", "last_arrival",
        F.coalesce(F.col("in_index"), F.lit(False)).alias("in_index"),
    )


TRACE_REWRITE_AUDIT_SQL = """
WITH r AS (
  SELECT trace_id, request_time, coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id']) AS k, arrived_at
  FROM traces WHERE trace_id IS NOT NULL
), v AS (
  SELECT trace_id, count(*) AS versions FROM (SELECT DISTINCT trace_id, request_time, k FROM r) GROUP BY 1
)
SELECT v.trace_id, v.versions, min(r.arrived_at) AS first_arrival, max(r.arrived_at) AS last_arrival,
       v.trace_id IN (SELECT trace_id FROM trace_index) AS in_index
FROM v JOIN r USING (trace_id) WHERE v.versions >= 2 GROUP BY v.trace_id, v.versions
"""
