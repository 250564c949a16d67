"""Throttle jobs over the request log: per-IP limiter and the chained IP, token, user gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.config import RateLimits
from tracelink.functions import keys
from tracelink.operators.throttle import rate_limit
from tracelink.plans.requests import parsed_requests
from tracelink.sources.tables import TableSet


def ip_rate_limit(spark: SparkSession, data_dir: str, limits: RateLimits = RateLimits()) -> DataFrame:
    """Per-IP sliding-window admission over every request."""
    req = TableSet(spark, data_dir).requests().select(
        "request_seq", "received_at", keys.ip_key(F.col("client_ip")).alias("ip_key")
    )
    out = rate_limit(req, "ip_key", "received_at", "request_seq", limits.per_ip, limits.window_seconds)
    return out.select("request_seq", "ip_key", "allowed", "retry_after")


def chain_gates(rows: DataFrame, limits: RateLimits) -> DataFrame:
    """Apply the IP, token and user gates in order to rows with ip_key, token_key, user_key.

    Each gate sees only rows admitted by the earlier ones; admissions spend
    budget even when a later gate rejects. Adds allowed, limit_scope, retry_after.
    """
    gates = [("ip", "ip_key", limits.per_ip), ("token", "token_key", limits.per_token), ("user", "user_key", limits.per_user)]
    state = rows.withColumn("allowed", F.lit(True)).withColumn("limit_scope", F.lit(None).cast("string")).withColumn(
        "retry_after", F.lit(0)
    )
    for scope, key, limit in gates:
        active = state.where(F.col("allowed")).drop("allowed", "retry_after")
        done = state.where(~F.col("allowed"))
        decided = rate_limit(active, key, "received_at", "request_seq", limit, limits.window_seconds)
        decided = decided.withColumn(
            "limit_scope", F.when(~F.col("allowed"), F.lit(scope)).otherwise(F.col("limit_scope"))
        )
        state = decided.unionByName(done)
    return state


def rate_limit_scopes(spark: SparkSession, data_dir: str, limits: RateLimits = RateLimits()) -> DataFrame:
    """Chained IP, token and user limits over requests whose body parses."""
    context = ("request_seq", "received_at", "client_ip", "auth_header")
    p = parsed_requests(spark, data_dir, context, ("user_id",)).where(F.col("parse_ok"))
    rows = p.select(
        "request_seq",
        "received_at",
        keys.ip_key(F.col("client_ip")).alias("ip_key"),
        keys.token_key(F.col("auth_header")).alias("token_key"),
        keys.user_key(F.col("parse_ok"), F.col("user_id")).alias("user_key"),
    )
    return chain_gates(rows, limits).select("request_seq", "allowed", "limit_scope", "retry_after")
