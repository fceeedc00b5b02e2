"""Training and scoring for small models. Data stays on the executors; only coefficients reach the driver."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    element_at,
    exp,
    greatest,
    lit,
    posexplode,
    sqrt,
    var_pop,
    zeroifnull,
)

from leaktrace.functions import evaluate_once
from leaktrace.sources.files import SharedPath


def _weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    terms = (
        f"{float(weight)!r}D * `{column}`"
        for column, weight in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join(terms)) + float(intercept)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model stored under ``path``.

    Each fit is saved to its own version directory and becomes current only once complete, so a failed fit
    leaves the previous model in use.
    """

    spark: SparkSession
    path: str

    def fit(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        reg_param: float = 0.002,
    ) -> None:
        """Fit and save a model of the boolean ``label_col``. Adds an all-zero row per class so both are present."""
        numeric_df = train_df.select(
            *(col(name).cast("double") for name in [*features, label_col])
        )
        dummy_df = self.spark.range(0, 2, 1, 1).select(
            *[lit(0.0)] * len(features), col("id").cast("double")
        )
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            # With few features, reweighted least squares (IRLS) needs far fewer passes than a gradient method.
            GeneralizedLinearRegression(
                labelCol=label_col, family="binomial", regParam=reg_param, tol=1e-3
            ),
        ]
        version = uuid.uuid4().hex
        Pipeline(stages=stages).fit(numeric_df.union(dummy_df)).save(
            f"{self.path}/{version}"
        )
        self._current.write_note(version)

    def log_odds(self) -> Column:
        """Return the saved model's log-odds as a column expression over its features."""
        version = self._current.read_note()
        if not version:
            raise ValueError(f"no fitted model is stored under {self.path}")
        assembler, regression = PipelineModel.load(f"{self.path}/{version}").stages
        return _weighted_sum(
            assembler.getInputCols(),
            regression.coefficients.toArray(),
            regression.intercept,
        )

    def probability(self) -> Column:
        """Return the saved model's predicted probability of the positive class."""
        return 1 / (1 + exp(-self.log_odds()))

    @property
    def _current(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_current")


@dataclass(frozen=True)
class CovarianceStats:
    """The mean vector and covariance matrix of a set of feature columns."""

    features: Sequence[str]
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> CovarianceStats:
        """Compute the statistics in one aggregation that collects one row per feature. Empty input gives zeros."""
        exploded_df = df.select(
            *features, posexplode(array(*features)).alias("_place", "_value")
        )
        moments = [
            avg("_value"),
            var_pop("_value"),
            *(avg(col("_value") * col(f)) for f in features),
        ]
        stats = np.zeros((len(features), len(moments)))
        for feature_index, *values in (
            exploded_df.groupBy("_place").agg(*moments).collect()
        ):
            stats[feature_index] = values
        means = stats[:, 0]
        variances = stats[:, 1]
        products = stats[:, 2:]
        covariances = products - np.outer(means, means)
        np.fill_diagonal(covariances, variances)
        return cls(features, means, covariances)

    def standardised(self) -> dict[str, Column]:
        """Return the non-constant features, scaled to zero mean and unit variance."""
        moments = zip(
            self.features,
            self.means.tolist(),
            np.sqrt(self.covariances.diagonal()).tolist(),
            strict=True,
        )
        return {
            name: (col(name) - mean) / stddev
            for name, mean, stddev in moments
            if stddev > 1e-12
        }

    def with_distance(self, df: DataFrame, noise_stddev: float) -> DataFrame:
        """Add each row's Mahalanobis ``distance`` from the mean and ``main_factor``, its top contributing feature.

        ``noise_stddev`` squared is added to each variance so that constant or duplicate features do not make
        the covariance matrix singular.
        """
        precision = np.linalg.inv(
            self.covariances + noise_stddev**2 * np.eye(len(self.features))
        )
        feature_means = zip(self.features, self.means.tolist(), strict=True)
        # Avoiding null checks keeps the generated code for the matrix product small enough to compile.
        offsets = {
            f"_offset_{name}": zeroifnull(col(name) - mean)
            for name, mean in feature_means
        }
        contributions = {
            f"_part{offset_col}": col(offset_col)
            * _weighted_sum(list(offsets), weights)
            for offset_col, weights in zip(offsets, precision, strict=True)
        }
        top_index = array_position(
            array(*contributions), greatest(*contributions)
        ).cast("int")
        return (
            df.withColumns(offsets)
            .withColumns(contributions)
            .withColumn(
                "distance", evaluate_once(sqrt(F.abs(sum(map(col, contributions)))))
            )
            .select(
                *df.columns,
                "distance",
                element_at(lit(list(self.features)), top_index).alias("main_factor"),
            )
        )


def with_cluster(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add each row's k-means cluster ID, computed on the standardised features.

    ``df`` is read several times and should be materialized.
    """
    scaled = {
        f"_scaled_{feature}": expr
        for feature, expr in CovarianceStats.of(df, features).standardised().items()
    }
    if not scaled:
        return df.withColumn(output_col, lit(0))
    features_df = VectorAssembler(
        inputCols=list(scaled), outputCol="features"
    ).transform(df.withColumns(scaled))
    model = KMeans(
        k=num_clusters, seed=0, maxIter=100, tol=1e-3, predictionCol=output_col
    ).fit(features_df)
    return model.transform(features_df).select(*df.columns, output_col)
