"""Fit linear models with MLlib and return them as column expressions for cheap scoring."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mobility_mart.sources.scratch import ScratchWorkspace


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def one_hot(value: Column, categories: Iterable) -> list[Column]:
    """One-hot encode ``value``. Unknown categories and nulls encode as all zeros."""
    return [indicator(value == category) for category in categories]


def fit_linear_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    reg_param: float,
) -> Column:
    """Fit a ridge regression and return its prediction expression. Features must be non-null."""
    with ScratchWorkspace(df.sparkSession, "examples") as workspace:
        train_df, label_range = _materialize_training_data(
            workspace, df, features, label, weight
        )
        if label_range.low == label_range.high:
            return F.lit(label_range.low or 0.0)
        model = LinearRegression(regParam=reg_param, weightCol="weight").fit(train_df)
    return _linear_score(model, features)


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    reg_param: float,
) -> Column:
    """Fit an L2-regularized logistic regression and return the positive-class probability.

    Features must be non-null. Returns a constant 0.5 unless the training data has both classes.
    """
    with ScratchWorkspace(df.sparkSession, "examples") as workspace:
        train_df, label_range = _materialize_training_data(
            workspace, df, features, label, weight
        )
        if label_range.low == label_range.high:
            return F.lit(0.5)
        model = LogisticRegression(regParam=reg_param, weightCol="weight").fit(train_df)
    return 1 / (1 + F.exp(-_linear_score(model, features)))


def _materialize_training_data(
    workspace: ScratchWorkspace,
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> tuple[DataFrame, Row]:
    train_df = df.select(
        array_to_vector(F.array(features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    return workspace.measure(train_df, low=F.min("label"), high=F.max("label"))


def _linear_score(model, features: Sequence[Column]) -> Column:
    terms = [
        feature * coef for feature, coef in zip(features, model.coefficients.tolist())
    ]
    return sum(terms, F.lit(model.intercept))
