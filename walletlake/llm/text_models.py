"""Hashed text features and logistic models, shared by the classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, text: Column) -> DataFrame:
    """``row``, all input columns as one struct, and ``text``, so that no column name can clash."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), text.alias("text"))


def hashed(frame: DataFrame, tokens: str, buckets: int, present_only: bool) -> DataFrame:
    """Adds ``features``: which hashed tokens occur, or the share of each in the text."""
    if present_only:
        return HashingTF(numFeatures=buckets, binary=True, inputCol=tokens, outputCol="features").transform(frame)
    counted = HashingTF(numFeatures=buckets, inputCol=tokens, outputCol="counts").transform(frame)
    return Normalizer(p=2.0, inputCol="counts", outputCol="features").transform(counted).drop("counts")


def logistic(frame: DataFrame, label: str, features: str = "features", penalty: float = 1e-3, weight: str | None = None) -> LogisticRegressionModel:
    """A fitted ridge logistic model."""
    model = LogisticRegression(featuresCol=features, labelCol=label, regParam=penalty, maxIter=15, tol=1e-4, rawPredictionCol="raw", probabilityCol="likely", predictionCol="guess")
    return (model.setWeightCol(weight) if weight else model).fit(frame)


def with_probability(model: LogisticRegressionModel, frame: DataFrame, column: str, features: str = "features") -> DataFrame:
    """Adds the model's probability of class 1."""
    scored = model.setFeaturesCol(features).transform(frame)
    return scored.withColumn(column, F.element_at(vector_to_array("likely"), 2)).drop("raw", "likely", "guess")
