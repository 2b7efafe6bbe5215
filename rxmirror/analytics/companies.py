"""Company analytics over the registrations. Registrants and manufacturers share one id space."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from rxmirror.analytics import terms
from rxmirror.analytics.terms import KEY, MANUFACTURER, REGISTRANT, VERSION
from rxmirror.functions.text import normalize_name
from rxmirror.operators.graphs import connected_components, page_rank
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.ranking import top_row_with_aggregates
from rxmirror.scratch import checkpoint_with_metrics

_COMPANY_COLUMNS = ("company_id", "name", "address", "country")
_REGISTRANT_COLUMNS = (
    REGISTRANT,
    terms.REGISTRANT_NAME,
    terms.REGISTRANT_ADDRESS,
    terms.REGISTRANT_COUNTRY,
)
_MANUFACTURER_COLUMNS = (
    MANUFACTURER,
    terms.MANUFACTURER_NAME,
    terms.MANUFACTURER_ADDRESS,
    terms.MANUFACTURER_COUNTRY,
)


def extract_company_mentions(records: DataFrame) -> DataFrame:
    """Unpivot each record into one row per non-null registrant or manufacturer id."""

    def build_mention(columns: tuple[str, ...]) -> Column:
        fields = (
            col(column).alias(name)
            for column, name in zip(columns, _COMPANY_COLUMNS, strict=True)
        )
        return struct(
            *fields, lit(columns == _REGISTRANT_COLUMNS).alias("is_registrant")
        )

    mentions = array(
        build_mention(_REGISTRANT_COLUMNS), build_mention(_MANUFACTURER_COLUMNS)
    )
    return records.select(KEY, VERSION, inline(mentions)).where(isnotnull("company_id"))


def build_company_table(registry: DataFrame) -> DataFrame:
    """Return each company's latest attributes, registration counts and number of name variants."""
    order_by = [VERSION, KEY, "is_registrant"]
    name_variants = top_row_with_aggregates(
        extract_company_mentions(registry),
        ["company_id", "name"],
        order_by,
        as_registrant=count_if("is_registrant"),
        as_manufacturer=count_if(~col("is_registrant")),
    )
    totals = {
        "registered": F.sum("as_registrant"),
        "manufactured": F.sum("as_manufacturer"),
        "name_spellings": count("name"),
    }
    return top_row_with_aggregates(
        name_variants, ["company_id"], order_by, **totals
    ).select(*_COMPANY_COLUMNS, *totals)


def cluster_companies_by_name(records: DataFrame) -> DataFrame:
    """Cluster company ids that are linked, directly or transitively, by a shared normalized name.

    Each id is linked only to the lowest id with that name, so a common name adds one edge per
    id rather than one per pair.
    """
    name_variants = (
        extract_company_mentions(records)
        .select(col("company_id").alias("node"), "name")
        .distinct()
    )
    normalized = checkpoint_with_metrics(
        name_variants.withColumn("name", normalize_name("name"))
    ).rows
    non_empty = normalized.where(col("name") != "")
    min_ids = non_empty.groupBy("name").agg(F.min("node").alias("b"))
    edges = lookup_join(
        non_empty, min_ids, ["name"], spread_by="node"
    ).withColumnRenamed("node", "a")
    clusters = connected_components(normalized.select("node").distinct(), edges)
    return clusters.toDF("company_id", "cluster_id", "cluster_size")


def compute_company_pagerank(
    registry: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the registrant-to-manufacturer graph, weighted by registration count."""
    edges = (
        registry.where(col(REGISTRANT) != col(MANUFACTURER))
        .groupBy(col(REGISTRANT).alias("source"), col(MANUFACTURER).alias("target"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "company_id", "score", "registrants"
    )
