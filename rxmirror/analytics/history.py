"""Reconstruct the record history that ``promote`` overwrites, using main and staging versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
)

from rxmirror.analytics.terms import DRUG_ID, DRUG_NAME, KEY, REGISTRANT, VERSION
from rxmirror.functions.rows import count_true, fingerprint, matching_names
from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.layout import RecordLayout
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.ranking import top_row_per_key
from rxmirror.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    lag_value,
    count_before,
)
from rxmirror.scratch import checkpoint_with_metrics


def union_versions(
    main: DataFrame, staged: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Union both tables' versioned rows. Main rows have no ``arrival_id``, so staging wins ties."""
    versions = staged.select("arrival_id", *layout.columns).unionByName(
        main.select(layout.columns), allowMissingColumns=True
    )
    return versions.where(isnotnull(layout.version))


def _build_timelines(
    versions: DataFrame, keys: list[str], version_col: str
) -> Sequences:
    """Order each key's versions by time, keeping only the latest arrival per timestamp."""
    deduplicated = top_row_per_key(versions, [*keys, version_col], ["arrival_id"]).drop(
        "arrival_id"
    )
    return Sequences.of(checkpoint_with_metrics(deduplicated), keys, [version_col])


def build_version_history(versions: DataFrame, layout: RecordLayout) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_to`` and ``is_current``.

    Versions that differ from the previous one only in their timestamp are dropped. Timelines are
    computed on fingerprints, so the wide rows are shuffled only once.
    """
    version_keys = [layout.key, layout.version]
    content_hash = col("content")
    fingerprints = versions.select(
        *version_keys,
        "arrival_id",
        fingerprint(layout.content_columns).alias("content")
    )
    validity_periods = (
        _build_timelines(fingerprints, [layout.key], layout.version)
        .measure(content_before=lag_value(content_hash))
        .where(~content_hash.eqNullSafe(col("content_before")))
        .measure(earlier=count_before(), valid_to=lead_value(col(layout.version)))
        .rows.select(
            *version_keys, (col("earlier") + 1).alias("version_no"), "valid_to"
        )
    )
    return (
        top_row_per_key(versions, version_keys, ["arrival_id"])
        .join(validity_periods.hint("merge"), version_keys)
        .select(
            *layout.columns,
            "version_no",
            "valid_to",
            isnull("valid_to").alias("is_current")
        )
    )


def get_state_as_of(
    versions: DataFrame, layout: RecordLayout, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return every key's latest version at or before each of ``timestamps`` (``as_of``).

    The timestamps divide time into periods. Only a key's latest version per period is kept, then
    exploded to all timestamps up to the key's next period, so no row is replicated before the
    shuffle.
    """
    timestamps = [timestamp_ntz_literal(ts) for ts in sorted(set(timestamps))]
    period = count_true(col(layout.version) > ts for ts in timestamps)
    in_range = versions.where(col(layout.version) <= timestamps[-1]).withColumn(
        "period", period
    )
    latest_per_period = top_row_per_key(
        in_range, [layout.key, "period"], [layout.version, "arrival_id"]
    )
    window = Window.partitionBy(layout.key).orderBy("period")
    num_valid_periods = lead("period", 1, len(timestamps)).over(window) - col("period")
    valid_timestamps = F.slice(
        array(*timestamps), col("period") + 1, col("periods_held")
    )
    return latest_per_period.withColumn("periods_held", num_valid_periods).select(
        explode(valid_timestamps).alias("as_of"), *layout.columns
    )


def find_registrant_transfers(versions: DataFrame) -> DataFrame:
    """Aggregate drug transfers by source and destination registrant.

    A drug is identified by registration number and drug id together, so that different drugs
    sharing a placeholder number aren't mistaken for transfers of a single drug.
    """
    drug_keys = [KEY, DRUG_ID]
    registrant_versions = versions.select(
        *drug_keys, VERSION, REGISTRANT, "arrival_id"
    ).dropna(subset=[DRUG_ID, REGISTRANT])
    transfers = (
        _build_timelines(registrant_versions, drug_keys, VERSION)
        .measure(from_company_id=lag_value(col(REGISTRANT)))
        .rows.withColumnRenamed(REGISTRANT, "to_company_id")
        .where(col("from_company_id") != col("to_company_id"))
    )
    return transfers.groupBy("from_company_id", "to_company_id").agg(
        count("*").alias("transfers"),
        count_distinct(*drug_keys).alias("drugs"),
        F.min(VERSION).alias("first_at"),
        F.max(VERSION).alias("last_at"),
    )


def find_version_conflicts(staged: DataFrame, layout: RecordLayout) -> DataFrame:
    """Find staged (key, version) pairs with conflicting content and list the fields that differ.

    Conflicts are detected on fingerprints; full rows are compared for only one arrival per variant.
    """
    version_keys = [layout.key, layout.version]
    versioned = staged.where(isnotnull(layout.version))
    variants = checkpoint_with_metrics(
        versioned.groupBy(
            *version_keys, fingerprint(layout.content_columns).alias("content")
        )
        .agg(
            count_distinct("arrival_id").alias("deliveries"),
            F.max("arrival_id").alias("arrival_id"),
        )
        .drop("content")
    ).rows
    conflicts = (
        variants.groupBy(version_keys).count().where(col("count") > 1).drop("count")
    )
    conflicting_variants = checkpoint_with_metrics(
        lookup_join(variants, conflicts, version_keys, "arrival_id", how="left_semi")
    )

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    differing_fields = matching_names(
        {column: has_conflict(column) for column in sorted(layout.content_columns)}
    )
    arrival_keys = [*version_keys, "arrival_id"]
    if conflicting_variants.is_small:
        versioned = versioned.join(
            conflicting_variants.join_side, arrival_keys, "left_semi"
        )
    return (
        versioned.dropDuplicates(arrival_keys)
        .join(conflicting_variants.join_side, arrival_keys)
        .groupBy(version_keys)
        .agg(
            count("*").alias("variants"),
            F.sum("deliveries").alias("deliveries"),
            F.max("arrival_id").alias("last_arrival_id"),
            differing_fields.alias("differing_fields"),
        )
    )


def find_overwritten_drugs(
    main: DataFrame, staged: DataFrame, promoted: DataFrame
) -> DataFrame:
    """Find drugs missing from ``promoted`` because another drug has their registration number.

    Main holds one row per number, so only one of the drugs sharing a placeholder number is kept.
    Returns one row per overwritten drug, with its latest number, name and version, and the id of
    the drug that replaced it (``kept_instead``). A promoted row with a null drug id may be the
    same drug, so it doesn't count as an overwrite.
    """
    drug_columns = [DRUG_ID, KEY, DRUG_NAME, VERSION]
    all_versions = staged.select(*drug_columns, "arrival_id").unionByName(
        main.select(drug_columns), allowMissingColumns=True
    )
    latest = top_row_per_key(
        all_versions.where(isnotnull(DRUG_ID)), [DRUG_ID], [VERSION, "arrival_id", KEY]
    )
    promoted_with_id = promoted.where(isnotnull(DRUG_ID))
    promoted_lookup = checkpoint_with_metrics(
        promoted_with_id.select(KEY, col(DRUG_ID).alias("kept_instead"))
    )
    promoted_ids = promoted_lookup.rows.select(
        col("kept_instead").alias(DRUG_ID)
    ).distinct()
    missing_drugs = latest.join(promoted_ids.hint("merge"), DRUG_ID, "left_anti")
    return lookup_join(missing_drugs, promoted_lookup, [KEY], DRUG_ID, "inner").select(
        *drug_columns, "kept_instead"
    )


def summarize_arrival_order(staged: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count arrivals per date by how each compares with its key's highest previous version."""
    staged_date = col("staged_at").cast("date").alias("staged_date")
    arrivals = staged.select(
        layout.key, "arrival_id", layout.version, staged_date
    ).distinct()
    version = col(layout.version)
    high_watermark = col("mark")
    ordered_arrivals = Sequences.of(
        checkpoint_with_metrics(arrivals), [layout.key], ["arrival_id"]
    )
    return (
        ordered_arrivals.measure(mark=max_before(version))
        .rows.groupBy("staged_date")
        .agg(
            count("*").alias("arrivals"),
            count_if(version.isNull()).alias("unversioned"),
            count_if(version.isNotNull() & high_watermark.isNull()).alias("first_seen"),
            count_if(version > high_watermark).alias("newer"),
            count_if(version == high_watermark).alias("resent"),
            count_if(version < high_watermark).alias("older"),
        )
    )
