"""Predict ratings from comment text, for reviews whose rating is missing or unreliable.

The model is multinomial naive Bayes over hashed tokens. It trains in one pass, its size does
not depend on the data, and scoring needs no shuffle.
"""

import logging

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns
from cupel.functions.numbers import parse_star_rating
from cupel.functions.text import fold_ascii

_NUM_FEATURES = 1 << 15
_NUM_CLASSES = 5

_log = logging.getLogger(__name__)


def _with_features(df: DataFrame) -> DataFrame:
    tokens = f"regexp_extract_all({fold_ascii('comment')}, '[A-Z0-9]+', 0)"
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.setBinary(True).transform(
        df.select("*", *aliased_columns(_words=tokens))
    )


def train_rating_model(silver: DataFrame, path: str) -> None:
    """Train on all published rows rated 1 to 5 and save the model to the new directory `path`."""
    examples = silver.select(
        "comment", *aliased_columns(label=f"rint({parse_star_rating('rating')}) - 1")
    ).dropna()
    # One empty example per class smooths the priors and keeps class indices aligned with labels.
    dummy_examples = silver.sparkSession.range(0, _NUM_CLASSES, 1, 1).selectExpr(
        "''", "double(id)"
    )
    NaiveBayes(smoothing=0.1).fit(_with_features(examples.union(dummy_examples))).save(
        path
    )


def predict_ratings(df: DataFrame, path: str) -> DataFrame:
    """Add `predicted_rating` to rows with a non-null comment, using the model saved at `path`.

    The estimate is the median of the predicted distribution, which minimizes the absolute error.
    """
    scored = NaiveBayesModel.load(path).transform(_with_features(df))
    probabilities = [f"_chances[{star_class}]" for star_class in range(_NUM_CLASSES)]
    below_median_flags = (
        f"int({' + '.join(probabilities[:rating])} < 0.5)"
        for rating in range(1, _NUM_CLASSES)
    )
    return scored.withColumn("_chances", vector_to_array("probability")).select(
        *df.columns,
        *aliased_columns(predicted_rating=f"1D + {' + '.join(below_median_flags)}"),
    )


def report_rating_error(
    predictions: DataFrame, silver: DataFrame
) -> dict[str, float | None]:
    """Log and return the mean absolute error on reviews with a valid rating not seen in training.

    `baseline_error` is the error from always predicting the mean published rating.
    """
    mean_rating = silver.selectExpr(f"avg({parse_star_rating('rating')})").scalar()
    rated = (
        predictions.filter("rating BETWEEN 1 AND 5")
        .groupBy("id", "rating", "predicted_rating")
        .agg(*aliased_columns(copies="count(*)"))
    )
    unseen = rated.join(silver.select("id").distinct(), "id", "anti")
    metrics = aliased_columns(
        reviews="coalesce(sum(copies), 0)",
        model_error="sum(copies * abs(rating - predicted_rating)) / sum(copies)",
        baseline_error="sum(copies * abs(rating - mean_rating)) / sum(copies)",
    )
    errors = (
        unseen.withColumn("mean_rating", mean_rating).agg(*metrics).first().asDict()
    )
    _log.info("Rating model: %s", errors)
    return errors
