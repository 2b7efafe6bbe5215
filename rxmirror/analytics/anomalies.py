"""Detect crawl runs that deviate from their job's baseline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    size,
    struct,
    when,
)

from rxmirror.functions.rows import matching_names
from rxmirror.functions.times import seconds_between
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.sequences import Sequences, max_before, lag_value
from rxmirror.scratch import checkpoint_with_metrics

# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV = 1.349


@dataclass(frozen=True)
class _AnomalyMetric:
    """A log-scale run metric, with a floor on its standard deviation and low/high flag names."""

    name: str
    measure: Column
    least_spread: float
    too_low: str
    too_high: str

    def quartiles(self, min_history: int) -> Column:
        """Aggregate a job's runs into the quartiles that ``median`` and ``score`` depend on."""
        percentiles = percentile_approx(self.measure, [0.25, 0.5, 0.75])
        return when(count(self.measure) >= min_history, percentiles).alias(self.name)

    @property
    def median(self) -> Column:
        return col(self.name)[1]

    def score(self, value: Column) -> Column:
        robust_stddev = (col(self.name)[2] - col(self.name)[0]) / _IQR_TO_STDDEV
        return (value - self.median) / greatest(robust_stddev, lit(self.least_spread))


def _add_run_metrics(runs: DataFrame) -> DataFrame:
    """Add each run's duration, the time since its job's previous run, and its expected count.

    The expected count is whichever of the job's previous two counts is closer, so neither a
    steady trend nor a return to normal after a single outlier is flagged.
    """
    valid_count = when(col("total_count") >= 0, col("total_count"))
    run_with_count = when(valid_count.isNotNull(), struct("run_id", "total_count"))
    history = (
        Sequences.of(runs, ["job_name"], ["run_id"])
        .measure(
            last_start=lag_value(col("started_at")), last=max_before(run_with_count)
        )
        .measure(second_last=max_before(when(valid_count.isNotNull(), col("last"))))
    )
    last = col("last.total_count")
    second_last = col("second_last.total_count")
    expected = when(
        F.abs(valid_count - second_last) < F.abs(valid_count - last), second_last
    ).otherwise(last)
    duration = seconds_between(col("started_at"), col("ended_at")).cast("double")
    gap = seconds_between(col("last_start"), col("started_at")).cast("double") / 3600
    return history.rows.select(
        "run_id",
        "job_name",
        "started_at",
        "total_count",
        expected.alias("expected_count"),
        duration.alias("duration_seconds"),
        gap.alias("gap_hours"),
    )


def crawl_anomalies(
    runs: DataFrame, threshold: float = 3.5, min_history: int = 5
) -> DataFrame:
    """Score each run's volume, duration and start interval against its job's baseline.

    Scores are robust z-scores around the job's median on a log scale, so a few outliers don't
    skew the baseline. A score is null if the metric is null, or is available for fewer than
    ``min_history`` of the job's runs. ``anomalies`` lists the flags for scores beyond
    ``threshold``. A job's last run is flagged ``then_stopped`` if the time from its start to the
    latest start of any job would count as a late start.
    """

    def clamped_log1p(column: str) -> Column:
        return log1p(when(col(column) < 0, 0).otherwise(col(column)))

    log_growth = clamped_log1p("total_count") - clamped_log1p("expected_count")
    volume = _AnomalyMetric("volume", log_growth, 0.04, "volume_drop", "volume_spike")
    duration = _AnomalyMetric(
        "duration", clamped_log1p("duration_seconds"), 0.25, "too_fast", "too_slow"
    )
    interval = _AnomalyMetric(
        "rhythm", clamped_log1p("gap_hours"), 0.15, "started_early", "started_late"
    )
    metrics = [volume, duration, interval]

    checkpoint = checkpoint_with_metrics(
        _add_run_metrics(runs), now=F.max("started_at").cast("string")
    )
    run_metrics = checkpoint.rows
    now = lit(checkpoint.totals["now"]).cast("timestamp_ntz")
    baselines = run_metrics.groupBy("job_name").agg(
        F.max("started_at").alias("final_start"),
        *(metric.quartiles(min_history) for metric in metrics),
    )
    flags = {}
    for metric in metrics:
        flags[metric.too_low] = metric.score(metric.measure) < -threshold
        flags[metric.too_high] = metric.score(metric.measure) > threshold
    log_idle_hours = log1p(seconds_between(col("started_at"), now) / 3600)
    is_last_run = col("started_at") == col("final_start")
    flags["then_stopped"] = is_last_run & (interval.score(log_idle_hours) > threshold)
    return (
        lookup_join(run_metrics, baselines, ["job_name"], spread_by="run_id")
        .select(
            *run_metrics.columns,
            expm1(duration.median).alias("usual_duration_seconds"),
            expm1(interval.median).alias("usual_gap_hours"),
            *(
                metric.score(metric.measure).alias(f"{metric.name}_score")
                for metric in metrics
            ),
            matching_names(flags).alias("anomalies"),
        )
        .withColumn("is_anomaly", size("anomalies") > 0)
    )
