"""Drug product reports: ingredients, strengths, substitutes, shelf life and search."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_extract,
    regexp_substr,
    replace,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rxmirror.analytics.terms import (
    DOSAGE_FORM,
    DRUG_NAME,
    EXPIRY,
    INGREDIENTS,
    KEY,
    MANUFACTURER,
    SHELF_LIFE,
    STRENGTHS,
    VERSION,
    ingredient_set,
    is_withdrawn,
)
from rxmirror.functions.text import normalize_label, normalized_words, split_list
from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.quantiles import cumulative_histogram, median
from rxmirror.operators.ranking import top_k_with_total
from rxmirror.scratch import checkpoint_with_metrics

_LEADING_NUMBER_PATTERN = r"\A\d++(?:[.,]\d++)?+"
_MILLIGRAMS_PER_UNIT = {"mg": 1.0, "g": 1000.0, "mcg": 0.001}
_YEAR_WORDS = ("năm", "year")


def _parse_leading_number(text: Column) -> Column:
    """Parse the leading number, allowing a decimal comma. Return null if there is none."""
    digits = regexp_substr(text, lit(_LEADING_NUMBER_PATTERN))
    return replace(digits, lit(","), lit(".")).cast("double")


def milligrams(strength: Column) -> Column:
    """Convert a mass such as ``2,5 g`` to milligrams. Other strengths (``10mg/5ml``) yield null."""
    unit = regexp_extract(strength, rf"{_LEADING_NUMBER_PATTERN} *([A-Za-z]+)\z", 1)
    conversion_factors = map_from_arrays(
        lit(list(_MILLIGRAMS_PER_UNIT)), lit(list(_MILLIGRAMS_PER_UNIT.values()))
    )
    return try_element_at(conversion_factors, lower(unit)) * _parse_leading_number(
        strength
    )


def shelf_life_months(text: Column | str) -> Column:
    """Parse a shelf life into months. The leading number is in months unless a year unit follows."""
    label = normalize_label(text)
    in_years = label.rlike(f"{_LEADING_NUMBER_PATTERN} *(?:{'|'.join(_YEAR_WORDS)})")
    return _parse_leading_number(label) * when(in_years, 12).otherwise(1)


def parse_ingredient_strengths(registry: DataFrame) -> DataFrame:
    """Explode to one row per ingredient. Strength is null if the two lists differ in length."""
    arrays_df = registry.select(
        KEY,
        split_list(INGREDIENTS).alias("ingredients"),
        split_list(STRENGTHS).alias("strengths"),
    )
    aligned_strengths = when(size("strengths") == size("ingredients"), col("strengths"))
    return (
        arrays_df.select(
            KEY, aligned_strengths.alias("strengths"), posexplode("ingredients")
        )
        .withColumn("strength", get("strengths", "pos"))
        .select(
            KEY,
            "pos",
            lower("col").alias("ingredient"),
            "strength",
            milligrams(col("strength")).alias("strength_mg"),
        )
    )


def compute_supply_concentration(registry: DataFrame, now: datetime) -> DataFrame:
    """Compute the manufacturer count, top share and Herfindahl index per in-force ingredient."""
    in_force = ~is_withdrawn() & (
        isnull(EXPIRY) | (col(EXPIRY) > timestamp_ntz_literal(now))
    )
    count, total = col("count"), F.sum("count")
    return (
        registry.where(in_force & isnotnull(MANUFACTURER))
        .select(MANUFACTURER, explode(ingredient_set()).alias("ingredient"))
        .groupBy("ingredient", MANUFACTURER)
        .count()
        .groupBy("ingredient")
        .agg(
            total.alias("registrations"),
            F.count("*").alias("manufacturers"),
            min_by(MANUFACTURER, struct(-count, MANUFACTURER)).alias(
                "top_manufacturer_id"
            ),
            (F.max(count) / total).alias("top_share"),
            (F.sum(F.pow(count, 2)) / F.pow(total, 2)).alias("concentration"),
        )
    )


def substitutes(registry: DataFrame, now: datetime) -> DataFrame:
    """Count the substitutes for each withdrawn registration and find the one that expires last.

    A substitute is in force, has the same dosage form and ingredients, and has a different
    manufacturer. To avoid a pairwise self-join, the count is the product's total minus the count
    for the registration's own manufacturer. The best substitute is the product's top-ranked
    registration or, if that has the same manufacturer, the second-ranked manufacturer's best.
    """
    product_keys = ["form", "ingredients"]
    products_df = registry.withColumns(
        {
            "form": normalize_label(DOSAGE_FORM),
            "ingredients": array_join(ingredient_set(), ";"),
        }
    )
    is_candidate = (
        ~is_withdrawn()
        & (col(EXPIRY) > timestamp_ntz_literal(now))
        & (col("ingredients") != "")
    )
    expiry_sort_key = struct(
        (timestamp_ntz_literal(now) - col(EXPIRY)).alias("overdue"), KEY
    )
    supply = checkpoint_with_metrics(
        products_df.where(is_candidate)
        .dropna(subset=["form", MANUFACTURER])
        .groupBy(*product_keys, MANUFACTURER)
        .agg(F.count("*").alias("own"), F.min(expiry_sort_key).alias("best"))
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    top_candidates_df = (
        top_k_with_total(
            supply.rows, product_keys, [col("best")], 2, col("own"), MANUFACTURER
        )
        .groupBy(product_keys)
        .agg(
            F.max("total").alias("total"),
            value_at_rank(1, MANUFACTURER).alias("leading_maker"),
            value_at_rank(1, f"best.{KEY}").alias("leader"),
            value_at_rank(2, f"best.{KEY}").alias("runner_up"),
        )
    )
    withdrawn_df = products_df.where(is_withdrawn()).select(
        KEY, *product_keys, MANUFACTURER
    )
    with_supply_df = lookup_join(
        withdrawn_df, supply, [*product_keys, MANUFACTURER], spread_by=KEY
    )
    is_top_manufacturer = col(MANUFACTURER) == col("leading_maker")
    best_substitute = when(is_top_manufacturer, col("runner_up")).otherwise(
        col("leader")
    )
    return lookup_join(
        with_supply_df, top_candidates_df, product_keys, spread_by=KEY
    ).select(
        KEY,
        (zeroifnull("total") - zeroifnull("own")).alias("substitutes"),
        best_substitute.alias("best_substitute"),
    )


def summarize_shelf_life_by_form(registry: DataFrame) -> DataFrame:
    """Compute the range, exact median and mean of parseable shelf lives (months) per dosage form."""
    shelf_life_df = registry.select(
        normalize_label(DOSAGE_FORM).alias("dosage_form"),
        shelf_life_months(SHELF_LIFE).alias("months"),
    )
    return (
        cumulative_histogram(shelf_life_df, ["dosage_form"], "months")
        .groupBy("dosage_form")
        .agg(
            F.sum("rows").alias("registrations"),
            coalesce(F.max("measured"), lit(0)).alias("readable"),
            F.min("months").alias("min_months"),
            median("months").alias("median_months"),
            (F.sum(col("months") * col("rows")) / F.max("measured")).alias(
                "mean_months"
            ),
            F.max("months").alias("max_months"),
        )
    )


def search(registry: DataFrame, queries: Sequence[str], top_k: int = 20) -> DataFrame:
    """Return the most recently modified matches and the total match count for each query.

    A row matches if its name, ingredients and dosage form together contain every word of the
    query, ignoring case and accents. All queries are evaluated in a single scan.
    """
    tokenized_queries = array(
        *(
            struct(
                lit(text).alias("search_text"),
                normalized_words(lit(text)).alias("wanted"),
            )
            for text in dict.fromkeys(queries)
        )
    )
    words = normalized_words(concat_ws(" ", DRUG_NAME, INGREDIENTS, DOSAGE_FORM))
    matches_df = (
        registry.select(KEY, DRUG_NAME, VERSION, words.alias("words"))
        .select("*", inline(tokenized_queries))
        .where(size(array_except("wanted", "words")) == 0)
    )
    order_by = [desc(VERSION), asc(KEY)]
    return top_k_with_total(
        matches_df, ["search_text"], order_by, top_k, lit(1), KEY
    ).select(
        "search_text", "place", KEY, DRUG_NAME, col("total").alias("total_matches")
    )
