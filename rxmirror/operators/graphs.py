"""Iterative graph algorithms. Each iteration is checkpointed to shared storage before the next."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import Saved, checkpoint_with_metrics, estimate_row_size, written
from rxmirror.session import max_rows_per_slice

# Once a table is broadcast, additional joins against it are nearly free.
_HOPS_PER_BROADCAST = 4


def _rename_columns(table: Saved, *names: str) -> Saved:
    return replace(table, rows=table.rows.toDF(*names))


def _extend_paths(paths: DataFrame, known_paths: Saved) -> DataFrame:
    """Extend each path with the known path starting at its end, or mark it done if none exists."""
    next_paths = _rename_columns(
        known_paths, "ancestor", "further", "further_depth", "further_done"
    )
    return lookup_join(paths, next_paths, ["ancestor"], spread_by="node").selectExpr(
        "node",
        "coalesce(further, ancestor) AS ancestor",
        "depth + coalesce(further_depth, 0) AS depth",
        "coalesce(further_done, true) AS done",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root in ``edges`` (``node``, ``parent``; one row per node).

    A root is a parent with no row of its own. Returns ``node``, ``root`` and ``depth``; the last
    two are null if the path reaches a cycle. Pointer jumping at least doubles the length of every
    unresolved path per iteration, so a chain of n edges takes log2(n) iterations.
    """
    paths = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS done"
    )
    is_done = col("done")
    metrics = {
        "open": count_if(~is_done),
        "done_size": F.sum(when(is_done, estimate_row_size(paths.schema)).otherwise(0)),
    }
    latest = known_paths = written(paths, **metrics)
    resolved = latest.rows.where(is_done)
    resolved_size = 0
    prev_open_count = None
    # If any unresolved path has a root, the shortest one resolves in the next iteration, so an
    # unchanged count means that all remaining paths lead to cycles.
    while latest.totals["open"] not in (0, prev_open_count):
        prev_open_count = latest.totals["open"]
        paths = latest.rows.where(~is_done)
        for _ in range(_HOPS_PER_BROADCAST if known_paths.is_small else 1):
            paths = _extend_paths(paths, known_paths)
        latest = written(paths, **metrics)
        known_paths = replace(
            known_paths,
            rows=resolved.union(latest.rows),
            size=resolved_size + latest.size,
        )
        resolved = resolved.union(latest.rows.where(is_done))
        resolved_size += latest.totals["done_size"]
    return known_paths.rows.select(
        "node",
        when(is_done, col("ancestor")).alias("root"),
        when(is_done, col("depth")).alias("depth"),
    )


def _relabel_with_roots(
    df: DataFrame, column: str, roots: Saved, spread_by: str
) -> DataFrame:
    joined_df = lookup_join(
        df, _rename_columns(roots, column, "_root"), [column], spread_by
    )
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _canonicalize_edges(edges: DataFrame) -> Saved:
    """Drop self-loops, orient edges so that ``a`` > ``b``, and deduplicate them."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return written(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node``, its ``component`` (lowest connected node) and the component ``size``.

    ``edges`` has columns ``a`` and ``b``. Each iteration links every node to its lowest neighbour
    and contracts the resulting trees into their roots, which at least halves the number of
    non-isolated nodes every two iterations.
    """
    labels = nodes.select("node", col("node").alias("component"))
    remaining_edges = _canonicalize_edges(edges)
    while remaining_edges.count:
        parents = remaining_edges.rows.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = checkpoint_with_metrics(find_roots(parents).drop("depth"))
        labels = _relabel_with_roots(labels, "component", roots, spread_by="node")
        # Relabelling makes all edges of a star identical, so salt by their original endpoints.
        relabelled_edges = remaining_edges.rows.withColumn("edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled_edges = _relabel_with_roots(
                relabelled_edges, endpoint, roots, spread_by="edge"
            )
        remaining_edges = _canonicalize_edges(relabelled_edges)
    labels = checkpoint_with_metrics(labels).rows
    sizes = labels.groupBy("component").agg(count("*").alias("size"))
    return lookup_join(labels, sizes, ["component"], "node").select(
        "node", "component", "size"
    )


def _compute_node_stats(edges: Saved) -> Saved:
    """Compute per-node ``outgoing`` weight, in-degree (``sources``) and salt count (``parts``)."""
    endpoints = edges.rows.selectExpr("source AS node", "weight").union(
        edges.rows.selectExpr("target", "NULL")
    )
    max_edges_per_bucket = max_rows_per_slice(edges.rows.sparkSession, edges.count)
    return checkpoint_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("outgoing"),
            count_if(isnull("weight")).alias("sources"),
            ceil(count("weight") / max_edges_per_bucket).cast("int").alias("parts"),
        )
    )


def _normalize_link_weights(
    edges: DataFrame, nodes: Saved, damping: float
) -> DataFrame:
    """Return each edge with its damped ``share`` of the source's score and its salt (``part``)."""
    source_stats = nodes.select(col("node").alias("source"), "outgoing", "parts")
    target_stats = nodes.select(
        col("node").alias("target"), col("parts").alias("target_parts")
    )
    enriched_edges = lookup_join(
        lookup_join(edges, source_stats, ["source"], "target"),
        target_stats,
        ["target"],
        "source",
    )
    return enriched_edges.select(
        "source",
        pmod(F.hash("target"), "parts").alias("part"),
        "target",
        "target_parts",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank on ``edges`` (``source``, ``target``, ``weight``; one row per pair).

    Returns ``node``, ``score`` and ``sources`` (the in-degree). Dangling nodes distribute their
    score evenly across all nodes.

    Each score is a base score shared by all nodes plus the node's own ``inflow``. Scores sum to 1,
    so the base score is derived from the total inflow. To avoid skew, a hub's outgoing edges are
    salted into buckets once, and each iteration replicates the hub's inflow to every bucket.
    """
    saved_edges = checkpoint_with_metrics(edges)
    nodes = _compute_node_stats(saved_edges)
    transitions = checkpoint_with_metrics(
        _normalize_link_weights(saved_edges.rows, nodes, damping)
    ).rows

    node_count = max(nodes.count, 1)
    base_score = 1 / node_count
    inflows = nodes.select("node", "parts", lit(0.0).alias("inflow"))
    for _ in range(iterations):
        salted_inflows = inflows.join_side.selectExpr(
            "node AS source",
            "posexplode(array_repeat(inflow, parts)) AS (part, inflow)",
        )
        next_inflows = (
            transitions.join(salted_inflows, ["source", "part"], "left")
            .groupBy("target", "target_parts")
            .agg(expr(f"sum((coalesce(inflow, 0) + {base_score!r}D) * share)"))
            .toDF("node", "parts", "inflow")
        )
        inflows = checkpoint_with_metrics(next_inflows, total=F.sum("inflow"))
        base_score = (1 - (inflows.totals["total"] or 0.0)) / node_count
    score = coalesce("inflow", lit(0.0)) + base_score
    return nodes.rows.join(inflows.join_side, "node", "left").select(
        "node", score.alias("score"), "sources"
    )
