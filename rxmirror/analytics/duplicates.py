"""Detect near-duplicate registrations and brand names."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    transform,
    xxhash64,
)

from rxmirror.analytics.terms import DRUG_NAME, INGREDIENTS, KEY
from rxmirror.functions.text import first_word, shingles
from rxmirror.operators.graphs import connected_components
from rxmirror.operators.joins import lookup_join, filter_by_keys
from rxmirror.operators.similarity import (
    required_band_count,
    find_candidate_pairs,
    explode_tile_ids,
    jaccard,
    may_reach_threshold,
    minhash_buckets,
    find_one_edit_pairs,
    bit_signature,
    tile_count,
    assign_tile_id,
    add_column_suffix,
)
from rxmirror.scratch import Saved, checkpoint_with_metrics
from rxmirror.session import estimate_task_count

_SHINGLE_WIDTH = 3
_TEXT_COLUMNS = ["name", "ingredients"]
_SIMILARITY_COLUMNS = ["name_similarity", "ingredient_similarity"]
_PROFILES_PER_TASK = 2500
_PAIRS_PER_TASK = 100_000


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings for candidate generation, independent of table size.

    Each band combines ``name_hashes`` hashes of the name and ``ingredient_hashes`` hashes of the
    ingredients. The band count is chosen so that a pair exactly at both thresholds is found with
    probability ``recall``. More hashes require more bands but produce fewer false positives,
    which pays off above a few million descriptions.
    """

    name_hashes: int = 2
    ingredient_hashes: int = 2
    recall: float = 0.99


def find_similar_brands(registry: DataFrame, min_length: int = 5) -> DataFrame:
    """Return all pairs of brands (the first word of a drug name) at edit distance one."""
    brands = checkpoint_with_metrics(
        registry.groupBy(lower(first_word(DRUG_NAME)).alias("brand"))
        .count()
        .where(length("brand") >= min_length)
    )
    return (
        find_one_edit_pairs(brands.rows, "brand")
        .select("a.brand", "b.brand", "a.count", "b.count")
        .toDF("brand_a", "brand_b", "registrations_a", "registrations_b")
    )


def _normalize_descriptions(registry: DataFrame) -> DataFrame:
    """Lowercase each registration's name and ingredients and remove whitespace and semicolons."""

    def normalize(column: str) -> Column:
        return regexp_replace(lower(column), r"[ \t\r\n;]+", "")

    normalized = registry.select(
        KEY, normalize(DRUG_NAME), normalize(INGREDIENTS)
    ).toDF(KEY, *_TEXT_COLUMNS)
    return normalized.where(
        (length("name") >= _SHINGLE_WIDTH) & (length("ingredients") >= _SHINGLE_WIDTH)
    )


def _build_profiles(descriptions: DataFrame) -> Saved:
    """Deduplicate descriptions into profiles with ``id``, ``first_number`` and ``members``."""
    deduplicated = descriptions.groupBy(_TEXT_COLUMNS).agg(
        F.min(KEY).alias("first_number"), count("*").alias("members")
    )
    return checkpoint_with_metrics(
        deduplicated.withColumn("id", monotonically_increasing_id())
    )


def _hash_trigrams(column: str) -> Column:
    """Return the column's character trigrams as 64-bit hashes, which intersect much faster."""
    return transform(
        shingles(col(column), _SHINGLE_WIDTH), lambda trigram: xxhash64(trigram)
    )


def _find_candidate_pairs(
    profiles: Saved, threshold: float, banding: LshConfig
) -> DataFrame:
    """Generate candidate profile pairs (``id_a``, ``id_b``) with MinHash LSH."""
    hash_counts = banding.name_hashes, banding.ingredient_hashes
    num_bands = required_band_count(threshold, sum(hash_counts), banding.recall)
    num_partitions = estimate_task_count(
        profiles.rows.sparkSession, profiles.count, _PROFILES_PER_TASK
    )
    signatures = checkpoint_with_metrics(
        profiles.rows.repartition(num_partitions, "id")
        .withColumns({column: _hash_trigrams(column) for column in _TEXT_COLUMNS})
        .select(
            "id",
            minhash_buckets(
                dict(zip(_TEXT_COLUMNS, hash_counts, strict=True)), num_bands
            ).alias("buckets"),
            *(bit_signature(column).alias(column) for column in _TEXT_COLUMNS),
        )
    )
    name_filter, ingredient_filter = (
        may_reach_threshold(col(f"{c}_a"), col(f"{c}_b"), threshold)
        for c in _TEXT_COLUMNS
    )
    return find_candidate_pairs(signatures.rows, name_filter & ingredient_filter)


def _find_similar_profiles(
    profiles: Saved, threshold: float, banding: LshConfig
) -> DataFrame:
    """Return verified candidate pairs with both ids, member counts and Jaccard similarities."""
    pairs = checkpoint_with_metrics(
        _find_candidate_pairs(profiles, threshold, banding)
    ).rows
    candidate_ids = pairs.select(explode(array("id_a", "id_b")).alias("id"))
    trigram_sets = checkpoint_with_metrics(
        filter_by_keys(profiles.rows, candidate_ids, ["id"]).select(
            "id",
            "members",
            *(_hash_trigrams(column).alias(column) for column in _TEXT_COLUMNS),
        )
    )
    for side, other_side in ("ab", "ba"):
        lookup = replace(
            trigram_sets, rows=add_column_suffix(trigram_sets.rows, f"_{side}")
        )
        pairs = lookup_join(pairs, lookup, [f"id_{side}"], spread_by=f"id_{other_side}")
    similarities = struct(
        *(jaccard(f"{column}_a", f"{column}_b") for column in _TEXT_COLUMNS)
    )
    # The single-row generator blocks predicate pushdown, which would compute each similarity twice.
    scored = pairs.select(
        "id_a",
        "id_b",
        "members_a",
        "members_b",
        inline(array(similarities)).alias(*_SIMILARITY_COLUMNS),
    )
    return scored.where(least(*_SIMILARITY_COLUMNS) >= threshold)


def find_near_duplicate_pairs(
    registry: DataFrame, threshold: float = 0.6, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return registration pairs whose name and ingredient similarities both reach ``threshold``.

    Uses the Jaccard similarity of character trigrams. Every pair is verified, and identical
    descriptions are always found. For other pairs, ``banding`` controls the false negative rate,
    which is independent of the other rows. Identical descriptions are compared once and expanded
    into pairs at the end, but n duplicates still produce n(n-1)/2 rows; use
    ``find_duplicate_groups`` to get one row per registration.
    """
    descriptions = _normalize_descriptions(registry)
    profiles = _build_profiles(descriptions)
    exact_duplicates = profiles.rows.where(col("members") > 1).select(
        "id", "id", "members", "members", lit(1.0), lit(1.0)
    )
    profile_pairs = checkpoint_with_metrics(
        _find_similar_profiles(profiles, threshold, banding).union(exact_duplicates),
        member_pairs=F.sum(col("members_a").cast("double") * col("members_b")),
    )
    members = checkpoint_with_metrics(
        lookup_join(descriptions, profiles, _TEXT_COLUMNS, spread_by=KEY).select(
            "id",
            assign_tile_id(KEY, tile_count(col("members"))).alias("tile"),
            col(KEY).alias("key"),
        )
    )

    num_partitions = estimate_task_count(
        registry.sparkSession,
        profile_pairs.totals["member_pairs"] or 0,
        _PAIRS_PER_TASK,
    )
    pairs = (
        profile_pairs.rows.withColumn(
            "tile_a", explode_tile_ids(tile_count(col("members_a")))
        )
        .withColumn("tile_b", explode_tile_ids(tile_count(col("members_b"))))
        .repartition(num_partitions, "id_a", "tile_a", "id_b", "tile_b")
    )
    for suffix in ("_a", "_b"):
        pairs = pairs.join(
            add_column_suffix(members.join_side, suffix),
            [f"id{suffix}", f"tile{suffix}"],
        )
    key_a, key_b = col("key_a"), col("key_b")
    return pairs.where((col("id_a") != col("id_b")) | (key_a < key_b)).select(
        least(key_a, key_b).alias(f"{KEY}_a"),
        greatest(key_a, key_b).alias(f"{KEY}_b"),
        *_SIMILARITY_COLUMNS,
    )


def find_duplicate_groups(
    registry: DataFrame, threshold: float = 0.6, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Group near-duplicate registrations into connected components.

    Returns one row per member, with ``group_number`` (the group's lowest registration number) and
    ``group_size``. A pair that MinHash misses (see ``LshConfig``) splits its group unless another
    path connects the two parts.
    """
    descriptions = _normalize_descriptions(registry)
    profiles = _build_profiles(descriptions)
    edges = _find_similar_profiles(profiles, threshold, banding).selectExpr(
        "id_a AS a", "id_b AS b"
    )
    components = connected_components(profiles.rows.selectExpr("id AS node"), edges)
    profile_components = checkpoint_with_metrics(
        profiles.rows.join(components.withColumnRenamed("node", "id"), "id")
    ).rows
    groups = (
        profile_components.groupBy("component")
        .agg(
            F.min("first_number").alias("group_number"),
            F.sum("members").alias("group_size"),
        )
        .where(col("group_size") > 1)
    )
    profile_groups = lookup_join(
        profile_components, groups, ["component"], spread_by="id", how="inner"
    )
    group_members = lookup_join(
        descriptions, profile_groups, _TEXT_COLUMNS, spread_by=KEY, how="inner"
    )
    return group_members.select(KEY, "group_number", "group_size")
