"""Predict award amounts from funding scheme, department, duration and team size."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemirror.models.splits import data_split, is_train
from pagemirror.operators.skew import materialize_and_join
from pagemirror.runtime.scratch import materialise

CATEGORIES = ("funding_scheme_id", "department")

# Smoothing pseudo-count: shrinks each category's target encoding toward the global mean.
PRIOR_PROJECTS = 1

# Longer durations come from sentinel dates that mean "no end date yet", such as the year 2099.
MAX_PLAUSIBLE_DAYS = 20 * 365

_MAX_LOG_AMOUNT = math.log(2**31 - 1)


def predict_awards(projects: DataFrame) -> DataFrame:
    """Return `data_split` and `predicted_amount` for each base row. Requires a `members` column.

    Effects are multiplicative: the scheme sets a baseline, and duration and team size scale it. The
    log amount is therefore fitted with single-pass ridge regression. Schemes and departments are
    target-encoded via a join, so cardinality is unbounded; unseen values get the global mean.
    """
    amount = F.col("award_amount")
    days = F.datediff("end_date", "start_date")
    numeric_features = {
        **_with_missing_indicator(
            "days", F.log(F.when(days.between(0, MAX_PLAUSIBLE_DAYS), days + 30))
        ),
        **_with_missing_indicator("team", F.log(F.size(F.array_compact("members")))),
    }
    features = materialise(
        projects.withColumns(numeric_features)
        .select(
            "project_key",
            amount,
            data_split("project_key", amount > 0),
            *CATEGORIES,
            *numeric_features,
        )
        .withColumn("label", F.when(is_train(), F.log(amount)))
    )
    passthrough_cols = ["project_key", "award_amount", "data_split"]
    global_mean = features.agg(F.avg("label")).first()[0]
    if global_mean is None:
        return features.select(
            *passthrough_cols, F.lit(None).cast("double").alias("predicted_amount")
        )

    for category_col in CATEGORIES:
        features = _target_encode(features, category_col, global_mean)
    features = materialise(features)
    train = features.where(is_train())
    stages = [
        VectorAssembler(
            inputCols=[*CATEGORIES, *numeric_features], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    log_amount = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_AMOUNT))
    predictions = Pipeline(stages=stages).fit(train).transform(features)
    return predictions.select(
        *passthrough_cols, F.exp(log_amount).alias("predicted_amount")
    )


def _target_encode(
    features: DataFrame, category_col: str, global_mean: float
) -> DataFrame:
    """Replace each category with its training labels' smoothed mean offset from `global_mean`."""
    residual = F.col("label") - global_mean
    encoding = F.zeroifnull(F.sum(residual)) / (F.count(residual) + PRIOR_PROJECTS)
    encodings = features.groupBy(category_col).agg(encoding.alias("level"))
    joined = materialize_and_join(
        features, encodings, [category_col], spread_by=["project_key"]
    )
    return joined.withColumn(category_col, F.col("level")).select(features.columns)


def _with_missing_indicator(name: str, value: Column) -> dict[str, Column]:
    """Return the zero-filled feature and a missing indicator, so the model can learn a default."""
    return {
        name: F.coalesce(value, F.lit(0.0)),
        f"no_{name}": value.isNull().cast("double"),
    }
