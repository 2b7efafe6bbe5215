"""Dashboard reports on registration status, expiry, growth and top manufacturers."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    extract,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from rxmirror.analytics.terms import (
    DRUG_CLASS,
    DRUG_NAME,
    EXPIRY,
    FORMER_NUMBER,
    ISSUED,
    KEY,
    MANUFACTURER,
    MANUFACTURER_COUNTRY,
    REGISTRANT,
    is_withdrawn,
)
from rxmirror.functions.text import normalize_label, is_non_empty
from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.operators.ranking import top_k_with_total


def _country_label() -> Column:
    return normalize_label(MANUFACTURER_COUNTRY).alias("country")


def rollup_by_status(registry: DataFrame, now: datetime) -> DataFrame:
    """Count registrations by status per country and class (``level`` 2), country (1) and overall (0)."""
    not_withdrawn = ~is_withdrawn()
    counts = {
        "registrations": F.count("*"),
        "withdrawn": count_if(~not_withdrawn),
        "undated": count_if(not_withdrawn & isnull(EXPIRY)),
        "expired": count_if(
            not_withdrawn & (col(EXPIRY) <= timestamp_ntz_literal(now))
        ),
        "valid": count_if(not_withdrawn & (col(EXPIRY) > timestamp_ntz_literal(now))),
    }
    counts_df = registry.groupBy(_country_label(), DRUG_CLASS, MANUFACTURER).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    # Add a zero-count row so that the rollup returns a grand total even for empty input.
    zero_df = registry.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0).alias(n) for n in counts)
    )
    return (
        counts_df.unionByName(zero_df, allowMissingColumns=True)
        .rollup("country", DRUG_CLASS)
        .agg(
            (2 - grouping("country") - grouping(DRUG_CLASS)).alias("level"),
            *(F.sum(name).alias(name) for name in counts),
            count_distinct(MANUFACTURER).alias("manufacturers"),
        )
        .where((col("registrations") > 0) | (col("level") == 0))
        .select("level", "country", DRUG_CLASS, *counts, "manufacturers")
    )


def find_expiring_registrations(
    registry: DataFrame, now: datetime, days: int = 180
) -> DataFrame:
    """Return registrations that expire within ``days`` and are not withdrawn or superseded."""
    expiry = col(EXPIRY)
    expires_soon = (expiry > timestamp_ntz_literal(now)) & (
        expiry <= timestamp_ntz_literal(now + timedelta(days=days))
    )
    superseded_keys_df = (
        registry.where(is_non_empty(FORMER_NUMBER) & (col(FORMER_NUMBER) != col(KEY)))
        .select(col(FORMER_NUMBER).alias(KEY))
        .distinct()
    )
    days_left = extract(lit("DAY"), expiry - timestamp_ntz_literal(now))
    return (
        registry.where(expires_soon & ~is_withdrawn())
        .join(superseded_keys_df, KEY, "left_anti")
        .select(KEY, DRUG_NAME, REGISTRANT, EXPIRY, days_left.alias("days_left"))
    )


def count_in_force_by_month(
    registry: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count issued, expired and in-force registrations, and active manufacturers, per month.

    In-force counts are as of the start of the month. They are running sums of +1 events at issue
    and -1 events at expiry, so the cost doesn't grow with the duration of a registration.
    """
    num_months = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )

    def month_index(timestamp: Column) -> Column:
        return (
            12 * (year(timestamp) - first_month.year)
            + F.month(timestamp)
            - first_month.month
        )

    def ceil_month_index(timestamp: Column) -> Column:
        index = month_index(timestamp - lit(timedelta(microseconds=1))) + 1
        return when(index < 0, 0).otherwise(index)

    def build_event(
        month: Column, issued: int = 0, expired: int = 0, change: int = 0
    ) -> Column:
        deltas = {"issued": issued, "expired": expired, "change": change}
        return struct(
            month.alias("month"), *(lit(n).alias(name) for name, n in deltas.items())
        )

    issued_at = col(ISSUED)
    expires_at = col(EXPIRY)
    events = array(
        build_event(month_index(issued_at), issued=1),
        build_event(month_index(expires_at), expired=1),
        build_event(ceil_month_index(issued_at), change=1),
        build_event(ceil_month_index(expires_at), change=-1),
    )
    sums = [F.sum(name).alias(name) for name in ("issued", "expired", "change")]
    in_force_count = F.sum("change").over(
        Window.partitionBy(MANUFACTURER).orderBy("month")
    )
    manufacturer_delta = (in_force_count > 0).cast("int") - (
        in_force_count > col("change")
    ).cast("int")
    per_manufacturer_df = (
        registry.where(
            issued_at.isNotNull() & (expires_at.isNull() | (expires_at > issued_at))
        )
        .select(MANUFACTURER, inline(events))
        .where(col("month").between(0, num_months - 1))
        .groupBy(MANUFACTURER, "month")
        .agg(*sums)
        .withColumn("makers", when(isnotnull(MANUFACTURER), manufacturer_delta))
    )
    calendar_df = registry.sparkSession.range(0, num_months, 1, 1).selectExpr(
        "int(id) AS month"
    )
    cumulative_window = Window.orderBy("month")
    return (
        per_manufacturer_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(*sums, F.sum("makers").alias("makers"))
        .fillna(0)
        .select(
            add_months(lit(first_month), "month").alias("month_start"),
            "issued",
            "expired",
            F.sum("change").over(cumulative_window).alias("in_force"),
            F.sum("makers").over(cumulative_window).alias("manufacturers_in_force"),
        )
    )


def rank_top_manufacturers(registry: DataFrame, top_k: int = 10) -> DataFrame:
    """Rank each country's top manufacturers, with their share and third-party registration count."""
    manufacturers_df = (
        registry.groupBy(_country_label(), MANUFACTURER)
        .agg(
            F.count("*").alias("registrations"),
            count_if(col(REGISTRANT) != col(MANUFACTURER)).alias("made_for_others"),
        )
        .dropna(subset=["country", MANUFACTURER])
    )
    count = col("registrations")
    order_by = [desc("registrations"), asc(MANUFACTURER)]
    return top_k_with_total(
        manufacturers_df, ["country"], order_by, top_k, count, MANUFACTURER
    ).select(
        "country",
        "place",
        MANUFACTURER,
        count,
        (count / col("total")).alias("share"),
        "made_for_others",
    )
