"""Reports over the fetcher's request log.

The log may ship a request twice (same attempt_id and values); every report
counts each attempt once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_CAP = 10


def attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id (shipped copies are identical)."""
    return log.dropDuplicates(["attempt_id"])


def fetch_summary(log: DataFrame) -> DataFrame:
    a = attempts(log)
    ok = F.col("status_code") == 200
    per = a.groupBy("purpose").agg(
        F.countDistinct("url").alias("attempted"),
        F.countDistinct(F.when(ok, F.col("url"))).alias("succeeded"),
        F.count(F.lit(1)).alias("requests"))
    return per.select(
        "purpose", "attempted", "succeeded", (F.col("attempted") - F.col("succeeded")).alias("failed"), "requests",
        F.when(F.col("attempted") > 0, F.round(100.0 * F.col("succeeded") / F.col("attempted"), 2))
        .alias("pct_success"))


def fetch_retries(log: DataFrame) -> DataFrame:
    a = attempts(log).where(F.col("purpose").isin("filing", "index"))
    per_url = a.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("status_code") == 200, F.col("requested_at"))).alias("first_ok"),
        F.min("requested_at").alias("first_try"))
    before = a.join(per_url.select("url", "first_ok"), "url").groupBy("url").agg(
        F.count_if(F.col("first_ok").isNull() | (F.col("requested_at") < F.col("first_ok")))
        .alias("attempts_before_ok"))
    wait = (F.unix_micros(F.col("first_ok").cast("timestamp")) -
            F.unix_micros(F.col("first_try").cast("timestamp"))) / 1e6
    return per_url.join(before, "url").select(
        "url", "attempts", "first_ok", "attempts_before_ok", wait.cast("double").alias("wait_seconds"))


def rate_cap_violations(log: DataFrame, cap: int = RATE_CAP) -> DataFrame:
    a = attempts(log)
    return (a.groupBy(F.date_trunc("second", "requested_at").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("url").alias("distinct_urls"))
            .where(F.col("requests") > cap))


def outcome(status) -> F.Column:
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s.isNull(), F.lit("network_error"))
            .when(s == 200, F.lit("ok"))
            .when(s == 429, F.lit("throttled"))
            .when((s >= 400) & (s < 500), F.lit("client_error"))
            .when((s >= 500) & (s < 600), F.lit("server_error"))
            .otherwise(F.lit("other")))


def hourly_health(a: DataFrame) -> DataFrame:
    """Requests and bytes per hour of request time, purpose and outcome."""
    return (a.groupBy(F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("window_start"),
                      "purpose", outcome("status_code").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes_received"), F.lit(0)).cast("bigint").alias("bytes")))
