"""A small batch does not shuffle the whole trace index or the stored hashes."""

import datetime as dt

from pyspark.sql import functions as F

from tracelink.config import DEFAULT_AS_OF, LinkBounds
from tracelink.operators import intake, relink, traces
from tracelink.schemas import INDEX_SCHEMA
from tracelink.session import written


def large_table(spark, tmp_dir):
    """An index that is too large for a broadcast; the IDs are made up."""
    rows = spark.range(400_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("trace_id"), F.sha2((F.col("id") % 200_000).cast("string"), 256).alias("tracking_id"),
        F.timestamp_seconds(F.col("id")).alias("request_time"),
    )
    rows.write.parquet(tmp_dir + "/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(tmp_dir + "/index")


def shuffled_scans(df):
    """How many scans of the large table are shuffled before a broadcast join has filtered them."""
    above, found = {}, 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = {d: x for d, x in above.items() if d < depth} | {depth: line}
        if "FileScan" in line and "/index]" in line:
            steps = [x for _, x in sorted(above.items(), reverse=True) if "BroadcastHashJoin" in x or "Exchange hash" in x]
            found += bool(steps) and "Exchange" in steps[0]
    return found


def test_index_and_hashes_are_filtered_where_they_are_read(spark, tmp_dir):
    index = large_table(spark, tmp_dir)
    some = index.limit(5).withColumn("feedback_id", F.substring("trace_id", 1, 8))
    when = DEFAULT_AS_OF - dt.timedelta(hours=1)
    feedback = written(some.select("feedback_id", "trace_id", "tracking_id", F.lit("no_match").alias("link_mode"), F.lit(when).alias("ingested_at")))
    batch = written(index.limit(20).select("trace_id", "tracking_id", "request_time"))
    current = traces.upsert_index(index, batch)
    bounds = LinkBounds(10, 100)
    for updates in (
        relink.relink_by_tracking(feedback, batch, current),
        relink.reconcile_by_trace(feedback, current, DEFAULT_AS_OF, bounds),
        relink.reconcile_by_tracking(feedback, current, DEFAULT_AS_OF, bounds),
    ):
        assert shuffled_scans(updates) == 0
        assert updates.count() == 5
    assert shuffled_scans(index.groupBy("tracking_id").count()) == 1  # the check sees what it looks for
    stored = index.withColumnRenamed("trace_id", "payload_hash")
    asked = written(stored.limit(3).select("payload_hash").unionByName(spark.createDataFrame([("new",)], "payload_hash string")))
    marked = intake.mark_stored(asked, stored)
    assert shuffled_scans(marked) == 0
    assert marked.where("stored").count() == 3 and marked.count() == 4
