"""Predict a product's category from the words of its name and its brand."""

import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import normalize_text
from ledgerloom.workspace import materialize_with_metric

NUM_HASHED_FEATURES = 2**16
HEAD_WORD_WEIGHT = 3
SMOOTHING = 0.3


def _with_features(products: DataFrame) -> DataFrame:
    """Add hashed name and brand features. The first word is upweighted because it usually gives the product type."""
    words = products.withColumn(
        "words", F.split(normalize_text(F.expr("coalesce(name, '')")), " ")
    )
    head_sql = f"array_repeat('head ' || words[0], {HEAD_WORD_WEIGHT})"
    brand_sql = "array('brand ' || coalesce(lower(brand), ''))"
    terms = words.selectExpr(
        "*", f"concat(array_distinct(words), {head_sql}, {brand_sql}) AS terms"
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(terms)


def predict_categories(
    staged_products: DataFrame, trained_before: datetime.date
) -> DataFrame:
    """Train naive Bayes on the categorized products first loaded before ``trained_before``, and predict all others.

    ``actual_category`` is returned for comparison only. Predictions are null only if the training set is empty.
    """
    deduplicated = staged_products.groupBy("product_id").agg(
        F.expr("min(product_name) AS name"),
        F.expr("min(brand) AS brand"),
        F.expr("min(category_name) AS actual_category"),
        F.expr(
            f"min(loaded_at) < DATE '{trained_before}' AND count(category_name) > 0 AS training"
        ),
    )
    products, training_count = materialize_with_metric(
        deduplicated, "count_if(training)"
    )
    unseen = products.filter("NOT training")
    if not training_count:
        return unseen.selectExpr(
            "product_id",
            "actual_category",
            "CAST(NULL AS STRING) AS predicted_category",
        )
    training = products.filter("training")
    label_indexer = StringIndexer(inputCol="actual_category", outputCol="label").fit(
        training
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        label_indexer.transform(_with_features(training))
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    predictions = label_converter.transform(model.transform(_with_features(unseen)))
    return predictions.select("product_id", "actual_category", "predicted_category")
