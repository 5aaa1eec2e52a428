"""Regularised logistic regression, shared by the binary classification models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

# Round scores to hide floating-point noise from the order in which tasks sum the gradient.
SCORE_DECIMALS = 6


class ScoringResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    report: dict[str, float | None]


def assemble_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the columns into a ``features`` vector, encoding True as 1 and null as 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    ).alias("features")


def fit_classifier(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    model_path: str,
    penalty: float,
) -> None:
    """Fit a binary classifier and save it to a new directory. With no training data, the model predicts 0.5."""
    training_df = df.select(
        assemble_feature_vector(features), col(label_col).cast("double").alias("label")
    )
    if df.isEmpty():
        balanced_labels = df.sparkSession.range(2).withColumnRenamed("id", "label")
        training_df = balanced_labels.select(
            assemble_feature_vector([lit(0)] * len(features)), "label"
        )
    LogisticRegression(family="binomial", regParam=penalty, maxIter=50).fit(
        training_df
    ).save(model_path)


def add_scores(df: DataFrame, features: Sequence[Column], model_path: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability from the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        df.select("*", assemble_feature_vector(features))
    )
    return scored.select(
        *df.columns,
        F.round(vector_to_array("probability")[1], SCORE_DECIMALS).alias("score")
    )


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC, with ties counting as half, or None if either class is absent."""
    labelled = scored.select("score", col(label_col).cast("double").alias("label"))
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
