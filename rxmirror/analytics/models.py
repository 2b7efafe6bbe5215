"""Classifiers trained on the registry. Feature hashing keeps the model size bounded."""

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
    year,
)

from rxmirror.analytics import terms
from rxmirror.analytics.terms import (
    DRUG_CLASS,
    DRUG_CLASSES,
    DRUG_ID,
    KEY,
    is_withdrawn,
)
from rxmirror.functions.text import first_word, normalize_name
from rxmirror.scratch import new_temporary_path

# Number of hash buckets. Colliding features are indistinguishable, so increase this if the number
# of manufacturers or ingredients in the registry approaches it.
DEFAULT_NUM_FEATURES = 1 << 18
# Most ingredients occur in only one class, so keep the probability of unseen pairs low.
_SMOOTHING = 0.05
# Precision of the Gaussian prior on each weight (L2 regularization). It limits overfitting to
# manufacturers with few registrations.
_WEIGHT_PRECISION = 5.0


def in_training_set() -> Column:
    """Select 80% of drugs for training, by id. The rest are held out for evaluation."""
    return coalesce(col(DRUG_ID) % 5 != 0, lit(False))


def _categorical_features(**columns: Column) -> Column:
    """Build one ``name=value`` token per keyword argument. Null is treated as its own category."""
    return array(*(concat_ws("=", lit(name), value) for name, value in columns.items()))


def _regex_features(name: str, column: str, pattern: str) -> Column:
    """Build one token per match of the pattern's capture group in the lower-cased column."""
    matches = regexp_extract_all(lower(coalesce(column, lit(""))), lit(pattern), 1)
    return transform(matches, lambda value: concat(lit(f"{name}="), value))


def _count_labels(examples_df: DataFrame) -> dict[int, int]:
    counts_df = examples_df.where(isnotnull("label")).groupBy("label").count()
    return dict(sorted(counts_df.collect()))


def _hash_and_split_by_label(
    examples_df: DataFrame, num_features: int
) -> tuple[DataFrame, DataFrame]:
    """Hash the ``facts`` tokens into ``features`` and return the labeled and unlabeled rows."""
    hashed_df = HashingTF(
        inputCol="facts", outputCol="features", numFeatures=num_features, binary=True
    ).transform(examples_df)
    return hashed_df.where(isnotnull("label")), hashed_df.where(isnull("label"))


def predict_classes(
    registry: DataFrame,
    training: Column | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Train a drug class model on product attributes and predict all rows not used for training.

    Uses naive Bayes, which trains in a single pass. ``training`` selects the training rows among
    those with a known class and defaults to ``in_training_set()``. ``known_class`` is returned for
    evaluation only. The model has ``num_features`` weights per class, regardless of table size.
    """
    training = in_training_set() if training is None else training
    known_class = when(col(DRUG_CLASS).isin(*DRUG_CLASSES), col(DRUG_CLASS))
    tokens = concat(
        _categorical_features(
            brand=lower(first_word(terms.DRUG_NAME)),
            form=normalize_name(terms.DOSAGE_FORM),
            standard=lower(terms.STANDARD),
            shelf_life=lower(terms.SHELF_LIFE),
        ),
        terms.ingredient_set(),
        _regex_features("unit", terms.STRENGTHS, r"([^\d\s.,;]+)"),
        # An ingredient's first word and its suffix help the model generalize to unseen ingredients.
        _regex_features("start", terms.INGREDIENTS, r"([^\s;]+)[^;]*"),
        _regex_features("ending", terms.INGREDIENTS, r"[^\s;]*([^\s;]{4})[^;]*"),
    )
    examples_df = registry.select(
        KEY,
        known_class.alias("known_class"),
        when(training, known_class).alias("label"),
        tokens.alias("facts"),
    )
    label_counts = _count_labels(examples_df)
    train_df, inference_df = _hash_and_split_by_label(examples_df, num_features)
    if len(label_counts) < 2:
        predicted_class = lit(min(label_counts or DRUG_CLASSES))
    else:
        inference_df = (
            NaiveBayes(smoothing=_SMOOTHING).fit(train_df).transform(inference_df)
        )
        # The prediction is an index into the training labels, sorted in ascending order.
        predicted_class = get(lit(list(label_counts)), col("prediction").cast("int"))
    return inference_df.select(
        KEY, "known_class", predicted_class.alias("predicted_class")
    )


def predict_withdrawals(
    registry: DataFrame,
    training: Column | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Train a withdrawal model and predict the ``risk`` of all rows not used for training.

    Uses logistic regression, so risks can be interpreted as probabilities. To avoid target
    leakage, the features exclude the withdrawal letter and the modification time, which a
    withdrawal updates. The model has ``num_features`` weights, regardless of table size.
    """
    training = in_training_set() if training is None else training
    tokens = _categorical_features(
        form=normalize_name(terms.DOSAGE_FORM),
        country=normalize_name(terms.MANUFACTURER_COUNTRY),
        manufacturer=col(terms.MANUFACTURER),
        drug_class=col(DRUG_CLASS),
        issue_year=year(terms.ISSUED),
        issue_period=floor(year(terms.ISSUED) / 5),
    )
    examples_df = registry.select(
        KEY,
        is_withdrawn().alias("withdrawn"),
        when(training, is_withdrawn().cast("int")).alias("label"),
        tokens.alias("facts"),
    )
    label_counts = _count_labels(examples_df)
    train_count = sum(label_counts.values())
    train_df, inference_df = _hash_and_split_by_label(examples_df, num_features)
    if len(label_counts) < 2:
        risk = lit(float(min(label_counts, default=0)))
    else:
        estimator = LogisticRegression(
            regParam=_WEIGHT_PRECISION / train_count,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        # Save and reload to drop the training summary, which Spark may fail to send to executors.
        model_path = new_temporary_path(registry.sparkSession)
        estimator.fit(train_df).save(model_path)
        inference_df = LogisticRegressionModel.load(model_path).transform(inference_df)
        risk = vector_to_array("probability")[1]
    return inference_df.select(KEY, "withdrawn", risk.alias("risk"))
