"""Trace the lineage of registration numbers that supersede one another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from rxmirror.analytics.terms import FORMER_NUMBER, KEY
from rxmirror.functions.text import is_non_empty
from rxmirror.operators.graphs import find_roots
from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import checkpoint_with_metrics


def trace_lineage(registry: DataFrame) -> DataFrame:
    """Trace each registration number to its root, and add that tree's size and latest number.

    Traversal follows former numbers and stops when one is not in the registry. If it reaches a
    cycle, the row is flagged ``looped`` and has a null root.
    """
    nodes = registry.select(col(KEY).alias("node"))
    parent_refs = registry.where(is_non_empty(FORMER_NUMBER)).select(
        col(KEY).alias("node"), col(FORMER_NUMBER).alias("parent")
    )
    edges = lookup_join(
        parent_refs, nodes.toDF("parent"), ["parent"], spread_by="node", how="left_semi"
    )
    roots = nodes.join(edges, "node", "left_anti").withColumns(
        {"root": col("node"), "depth": lit(0)}
    )
    lineage = checkpoint_with_metrics(find_roots(edges).unionByName(roots)).rows
    tree_stats = lineage.groupBy("root").agg(
        count("*").alias("family_size"),
        F.max(struct("depth", "node"))["node"].alias("latest_number"),
    )
    return lookup_join(lineage, tree_stats, ["root"], spread_by="node").select(
        col("node").alias(KEY),
        col("root").alias("root_number"),
        "depth",
        "family_size",
        "latest_number",
        isnull("root").alias("looped"),
    )
