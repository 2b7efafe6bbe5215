"""Reports and models built on the drug registry."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rxmirror.analytics import (
    companies,
    duplicates,
    lineage,
    market,
    models,
    products,
    segments,
)
from rxmirror.scratch import new_output_path, write_and_read
from rxmirror.sources.dataset import Dataset

# The as-of time of a dataset snapshot.
REPORT_TIME = datetime(2025, 7, 1)
FIRST_CHART_MONTH = date(2015, 1, 1)
SAVED_SEARCHES = ["vien nang mem", "hoan cung", "dung dich tiem natri", "siro forte"]


def registration_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up valid, expired and withdrawn registration counts by country and drug class."""
    return market.rollup_by_status(Dataset(spark, data_dir).registry(), REPORT_TIME)


def expiring_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registrations that expire within 180 days and have no successor yet."""
    return market.find_expiring_registrations(
        Dataset(spark, data_dir).registry(), REPORT_TIME
    )


def registrations_in_force_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations issued, expired and in force in each month."""
    registry_df = Dataset(spark, data_dir).registry()
    return market.count_in_force_by_month(
        registry_df, FIRST_CHART_MONTH, REPORT_TIME.date()
    )


def top_manufacturers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest manufacturers in each country."""
    return market.rank_top_manufacturers(Dataset(spark, data_dir).registry())


def ingredient_strength_index(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one row per listed ingredient, with its strength in milligrams where available."""
    index_df = products.parse_ingredient_strengths(Dataset(spark, data_dir).registry())
    return write_and_read(index_df, store or new_output_path(spark, "ingredients"))


def ingredient_supply_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each active ingredient's supply is among manufacturers."""
    return products.compute_supply_concentration(
        Dataset(spark, data_dir).registry(), REPORT_TIME
    )


def substitutes_for_withdrawn_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each withdrawn registration, find the same product from other manufacturers."""
    return products.substitutes(Dataset(spark, data_dir).registry(), REPORT_TIME)


def shelf_life_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text shelf life into months and summarize it by dosage form."""
    return products.summarize_shelf_life_by_form(Dataset(spark, data_dir).registry())


def search_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches over names, ingredients and forms, ignoring case and accents."""
    return products.search(Dataset(spark, data_dir).registry(), SAVED_SEARCHES)


def registration_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace former registration numbers to find each product's original and latest number."""
    return lineage.trace_lineage(Dataset(spark, data_dir).registry())


def company_dimension(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the company dimension table, with each company's latest name and address."""
    companies_df = companies.build_company_table(Dataset(spark, data_dir).registry())
    return write_and_read(companies_df, store or new_output_path(spark, "companies"))


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the IDs of the same company, matching on all names in the main and staging tables."""
    dataset = Dataset(spark, data_dir)
    records_df = dataset.registry().unionByName(
        dataset.staging(), allowMissingColumns=True
    )
    return companies.cluster_companies_by_name(records_df)


def manufacturer_dependence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use PageRank to rank companies by the market's dependence on them as contract manufacturers."""
    return companies.compute_company_pagerank(Dataset(spark, data_dir).registry())


def near_duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registration numbers that probably describe the same product."""
    return duplicates.find_near_duplicate_pairs(Dataset(spark, data_dir).registry())


def duplicate_registration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate registrations, labeling each group by its lowest registration number."""
    return duplicates.find_duplicate_groups(Dataset(spark, data_dir).registry())


def lookalike_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand names that differ by one letter, indicating a typo or a risk of mix-ups."""
    return duplicates.find_similar_brands(Dataset(spark, data_dir).registry())


def predict_drug_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the drug class for unlabeled and held-out registrations."""
    return models.predict_classes(Dataset(spark, data_dir).registry())


def predict_withdrawal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out registrations by how likely they are to be withdrawn."""
    return models.predict_withdrawals(Dataset(spark, data_dir).registry())


def segment_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster manufacturers into six segments by the mix of drug classes they produce."""
    return segments.manufacturer_segments(Dataset(spark, data_dir).registry())
