"""Health metrics and alerts for the portal and the crawl jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from rxmirror.functions.rows import first_matching_name
from rxmirror.functions.times import hour_start, timestamp_ntz_literal
from rxmirror.operators.pages import PAGE_KEYS, with_item_count
from rxmirror.operators.quantiles import cumulative_histogram, percentile
from rxmirror.operators.sequences import Sequences, sum_before


def summarize_fetch_health(fetches: DataFrame) -> DataFrame:
    """Compute hourly fetches, failures (no valid body), timeouts, retries and p95 latency."""
    hourly_df = fetches.withColumn("hour_start", hour_start(col("fetched_at")))
    is_failed = isnull("item_count")
    counts = {
        "failed": count_if(is_failed),
        "failed_with_200": count_if(is_failed & (col("http_status") == 200)),
        "timeouts": count_if(isnull("http_status")),
    }
    health_df = (
        cumulative_histogram(
            with_item_count(hourly_df), ["hour_start"], "elapsed_ms", **counts
        )
        .groupBy("hour_start")
        .agg(
            F.sum("rows").alias("fetches"),
            *(F.sum(name).alias(name) for name in counts),
            percentile("elapsed_ms", 95).alias("p95_elapsed_ms"),
        )
    )
    first_attempts_df = (
        hourly_df.groupBy(PAGE_KEYS)
        .agg(min_by("hour_start", "fetch_id").alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count("*").alias("first_tries"))
    )
    return health_df.join(first_attempts_df, "hour_start", "left").select(
        "hour_start",
        "fetches",
        *counts,
        (col("fetches") - zeroifnull("first_tries")).alias("retries"),
        (col("failed") / col("fetches")).alias("failure_rate"),
        "p95_elapsed_ms",
    )


def build_failure_alerts(
    runs: DataFrame,
    cursors: DataFrame,
    now: datetime,
    streak_threshold: int = 2,
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each job's failure count and streaks before ``now``, its cursor and ``alert`` status.

    A run with no end time counts as failed. Streaks are found by grouping failures on the number
    of preceding successful runs (gaps and islands).
    """
    has_started = col("started_at") < timestamp_ntz_literal(now)
    succeeded = isnotnull("ended_at")
    streaks_df = (
        Sequences.of(runs, ["job_name"], ["run_id"])
        .measure(successes=sum_before((has_started & succeeded).cast("int")))
        .rows.groupBy("job_name", "successes")
        .agg(
            count_if(has_started).alias("runs"),
            count_if(has_started & ~succeeded).alias("failures"),
        )
    )
    open_streak_length = when(
        col("runs") == col("failures"), col("failures")
    ).otherwise(0)
    counts = {
        "runs": F.sum("runs"),
        "failed_runs": F.sum("failures"),
        "longest_streak": F.max("failures"),
        "current_streak": max_by(open_streak_length, "successes"),
    }
    alert = first_matching_name(
        {
            "failing": col("current_streak") >= streak_threshold,
            "no_cursor": isnull("last_crawl_time"),
            "stale": col("last_crawl_time") < timestamp_ntz_literal(now - stale_after),
        },
        otherwise="ok",
    )
    return (
        streaks_df.groupBy("job_name")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(cursors, "job_name", "full")
        .fillna(0, list(counts))
        .withColumn("alert", alert)
    )
