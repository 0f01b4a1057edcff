"""Additive models over categorical features: an intercept plus one weight per feature value.

Examples with identical features are pre-aggregated into weighted groups, so the data is scanned once
and MLlib iterates over the groups. Feature values are indexed in Spark, and MLlib receives only the indices.
A fitted model is a table of weights, with the columns feature, feature_value, n_rows and weight.
It can be stored and read like any other table, and scoring is a lookup that also supports streaming.
Features must be non-null strings.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolake.dimensions import DIMENSIONS
from promolake.operators.joins import with_lookup_columns
from promolake.operators.ordering import with_row_number
from promolake.session import checkpoint_reliably, create_local_dataframe

INTERCEPT = "intercept"
CATEGORY_FEATURES = tuple(dimension.id_column for dimension in DIMENSIONS)

# L2 regularisation: the objective is the mean logistic loss plus REG_PARAM / 2 times the sum of squared weights.
REG_PARAM = 0.001

SOLVER_SETTINGS = {
    "standardization": False,
    "weightCol": "share",
    "tol": 1e-11,
    "maxIter": 100_000,
}

_SYNTHETIC_VALUE = 1e12
_SYNTHETIC_VARIANCE = 0.1

_WEIGHTS_SCHEMA = "feature string, feature_value string, n_rows bigint, weight double"


class ConvergenceError(ArithmeticError):
    """The solver reached its iteration limit without converging, so there are no weights to store."""


class _GroupedExamples(NamedTuple):
    """Examples aggregated by feature values, with their overall count, total sample weight and mean label."""

    rows: DataFrame
    features: Sequence[str]
    n_rows: int
    mass: float
    mean_label: float


def with_category_features(df: DataFrame) -> DataFrame:
    """Cast the six category ids to string features, treating null as a separate category."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit("none"))
            for name in CATEGORY_FEATURES
        }
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], sample_weight: Column | float = 1.0
) -> DataFrame:
    """Fit logistic regression weights for a binary `label`. Return only a smoothed intercept if a class is missing."""
    grouped = _group_examples(examples, features, sample_weight)
    if not 0 < grouped.mean_label < 1:
        positives = grouped.mass * grouped.mean_label
        return _intercept_row(
            grouped, math.log((positives + 1) / (grouped.mass - positives + 1))
        )
    terms, vectors, n_terms = _one_hot_encode(grouped)
    outcomes = vectors.selectExpr(
        "features",
        "stack(2, 1D, share * label, 0D, share * (1 - label)) AS (label, share)",
    )
    estimator = LogisticRegression(regParam=REG_PARAM, **SOLVER_SETTINGS)
    return _fit_weights(
        estimator,
        outcomes.union(_build_synthetic_example(grouped, n_terms)),
        grouped,
        terms,
    )


def fit_linear(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit least-squares weights for a finite `label`. An L2 penalty worth about one example makes them unique."""
    grouped = _group_examples(examples, features, 1.0)
    if not grouped.n_rows:
        return _intercept_row(grouped, 0.0)
    terms, vectors, _ = _one_hot_encode(grouped)
    estimator = LinearRegression(
        regParam=1 / grouped.n_rows, solver="l-bfgs", **SOLVER_SETTINGS
    )
    return _fit_weights(estimator, vectors, grouped, terms)


def with_prediction(
    df: DataFrame, weights: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the intercept plus the weights of each row's feature values. Unseen values contribute zero."""
    intercept = weights.filter(F.col("feature") == INTERCEPT).first().weight
    keys = _term_keys(features)
    weighted = with_lookup_columns(
        df, weights.select("feature", "feature_value", "weight"), keys
    )
    return weighted.select(
        *df.columns, sum(map(F.zeroifnull, keys), F.lit(intercept)).alias(output_col)
    )


def with_probability(
    df: DataFrame, weights: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the probability predicted by a logistic model."""
    return with_prediction(df, weights, features, output_col).withColumn(
        output_col, 1 / (1 + F.exp(-F.col(output_col)))
    )


def holdout_split(id_col: str, is_labelled: Column) -> Column:
    """Assign labelled rows to 'test' if the id is divisible by 5, else 'train'. Other rows are 'unlabelled'."""
    return F.when(
        is_labelled, F.when(F.col(id_col) % 5 == 0, "test").otherwise("train")
    ).otherwise("unlabelled")


def _group_examples(
    examples: DataFrame, features: Sequence[str], sample_weight: Column | float
) -> _GroupedExamples:
    aggs = {
        "n_rows": F.count("*"),
        "mass": F.sum(F.lit(sample_weight)),
        "labels": F.sum(sample_weight * F.col("label")),
    }
    groups = checkpoint_reliably(
        examples.groupBy(*features).agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )
    )
    n_rows, total_weight, label_sum = groups.agg(
        *[F.zeroifnull(F.sum(name)) for name in aggs]
    ).first()
    return _GroupedExamples(
        groups,
        features,
        n_rows,
        total_weight,
        label_sum / total_weight if total_weight else 0.0,
    )


def _one_hot_encode(grouped: _GroupedExamples) -> tuple[DataFrame, DataFrame, int]:
    """Return the feature values with a 1-based `number`, the groups as one-hot vectors, and the vector size."""
    values = grouped.rows.unpivot(
        "n_rows", list(grouped.features), "feature", "feature_value"
    )
    values = values.groupBy("feature", "feature_value").agg(
        F.sum("n_rows").alias("n_rows")
    )
    terms = with_row_number(values, ["feature", "feature_value"], "number")
    keys = _term_keys(grouped.features)
    n_terms = terms.count()
    indices = F.sort_array(F.array(*[F.col(key) - 1 for key in keys]))
    vectors = with_lookup_columns(grouped.rows, terms.drop("n_rows"), keys).select(
        _sparse_vector(n_terms, indices, 1.0),
        (F.col("labels") / F.col("mass")).alias("label"),
        (F.col("mass") / grouped.mass).alias("share"),
    )
    return terms, vectors, n_terms


def _build_synthetic_example(grouped: _GroupedExamples, n_terms: int) -> DataFrame:
    """Build one example that adds variance to every feature while adding less than 1e-12 to the loss gradient.

    MLlib divides each feature by its standard deviation even when it penalises the unscaled weights.
    Without this example, the steep penalty on a very rare value would make convergence very slow.
    """
    features = _sparse_vector(
        n_terms, F.sequence(F.col("id"), F.lit(n_terms - 1)), _SYNTHETIC_VALUE
    )
    sample_weight = F.lit(_SYNTHETIC_VARIANCE / _SYNTHETIC_VALUE**2)
    return grouped.rows.sparkSession.range(1, numPartitions=1).select(
        features, F.lit(0.0), sample_weight
    )


def _fit_weights(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    grouped: _GroupedExamples,
    terms: DataFrame,
) -> DataFrame:
    model = estimator.fit(checkpoint_reliably(examples))
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise ConvergenceError(
            f"The weights have not settled after {estimator.getMaxIter()} passes"
        )
    coefs = model.coefficients.toArray()
    weights = terms.sparkSession.createDataFrame(
        pa.table({"number": np.arange(len(coefs)) + 1, "weight": coefs})
    )
    return checkpoint_reliably(
        _intercept_row(grouped, model.intercept).union(
            terms.join(weights, "number").drop("number")
        )
    )


def _sparse_vector(size: int, indices: Column, value: float) -> Column:
    """Build MLlib's `features` column via JSON, since Spark SQL has no sparse vector constructor."""
    fields = {
        "type": 0,
        "size": size,
        "indices": indices,
        "values": F.array_repeat(F.lit(value), F.size(indices)),
    }
    vector = F.struct(
        *[F.lit(field).alias(name) for name, field in fields.items()]
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"].alias("features")


def _intercept_row(grouped: _GroupedExamples, weight: float) -> DataFrame:
    return create_local_dataframe(
        grouped.rows.sparkSession,
        [(INTERCEPT, "", grouped.n_rows, weight)],
        _WEIGHTS_SCHEMA,
    )


def _term_keys(features: Sequence[str]) -> dict[str, tuple[str, Column]]:
    return {f"_{feature}_term": (feature, F.col(feature)) for feature in features}
