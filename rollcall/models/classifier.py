"""Logistic regression over raw columns that may contain nulls or unseen categories."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.runtime import stage

MAX_ITERATIONS = 500

# CountVectorizer drops rare values beyond its default vocabulary size, so use the maximum vector size.
_UNLIMITED_CATEGORIES = 2**31 - 1


def predict_probability(
    df: DataFrame,
    key: str,
    label: str,
    *,
    learn_from: Column,
    predict_for: Column,
    categories: Mapping[str, Column],
    amounts: Mapping[str, Column] | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a binary classifier on the ``learn_from`` rows and score the ``predict_for`` rows.

    Returns ``key``, ``label`` and ``probability``. The only features are ``categories`` (categorical)
    and ``amounts`` (numeric). Nulls get their own indicator feature. Every category seen in training
    gets a weight, and unseen ones are ignored. If the training set lacks either class, every row gets
    its smoothed positive rate. Trains until convergence, and warns if ``max_iterations`` is reached first.
    """
    amounts = amounts or {}
    categorical = {
        **categories,
        **{name: value.isNull() for name, value in amounts.items()},
    }
    tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in categorical.items()
        )
    )
    examples = stage(
        df.filter(learn_from | predict_for).select(
            key,
            label,
            learn_from.alias("_learn"),
            predict_for.alias("_predict"),
            tokens.alias("_traits"),
            *(F.zeroifnull(value).alias(name) for name, value in amounts.items()),
        )
    )
    train_df = examples.filter("_learn")
    scoring_df = examples.filter("_predict")

    train_count, positive_count = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, train_count):
        return scoring_df.select(
            key,
            label,
            F.lit((positive_count + 1) / (train_count + 2)).alias("probability"),
        )
    stages = [
        CountVectorizer(
            inputCol="_traits", outputCol="_flags", vocabSize=_UNLIMITED_CATEGORIES
        ),
        VectorAssembler(inputCols=["_flags", *amounts], outputCol="features"),
        LogisticRegression(labelCol="_outcome", regParam=0.005, maxIter=max_iterations),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("_outcome", F.col(label).cast("double"))
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The model of {label} had not converged after {max_iterations} iterations",
            stacklevel=2,
        )
    return model.transform(scoring_df).select(
        key, label, vector_to_array("probability")[1].alias("probability")
    )
