"""Fit, save and load ML pipelines."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.models.features import Features, build_feature_stages
from toolcast.session import run_concurrently
from toolcast.sources.files import read_latest_version, commit_version
from toolcast.sources.scratch import cached
from toolcast.sources.tables import Warehouse

# Number of feature values that each task holds and scans per training iteration (about 64 MB).
TERMS_PER_TASK = 8_000_000


class NoExamplesError(ValueError):
    """Raised when the ledger has no history in the training period."""


def build_logistic_regression(label: str) -> GeneralizedLinearRegression:
    """Build the default classifier, which is well calibrated, interpretable and converges in a few Newton steps."""
    return GeneralizedLinearRegression(
        labelCol=label, family="binomial", regParam=1e-3, tol=1e-2
    )


def estimate_fit_partitions(rows: int, features: Features) -> int:
    """Return the number of partitions needed to keep `rows` feature vectors within `TERMS_PER_TASK` per task."""
    return max(math.ceil(rows * sum(map(len, features.values())) / TERMS_PER_TASK), 1)


def partition_for_fitting(examples: DataFrame, features: Features) -> DataFrame:
    """Repartition a large training set evenly by feature vector size, which far exceeds its size on disk.

    This triggers a count, so `examples` should be cheap to evaluate.
    """
    num_partitions = estimate_fit_partitions(examples.count(), features)
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    return (
        examples.repartition(max(num_partitions, parallelism))
        if num_partitions > 1
        else examples
    )


def fit_estimators(
    examples: DataFrame,
    features: Features,
    estimators: Sequence[Predictor],
    partitioned: bool = False,
) -> list[PipelineModel]:
    """Fit estimators concurrently on shared feature vectors and return pipelines that include the feature stages.

    Set `partitioned` to skip `partition_for_fitting` when the examples already have enough partitions.
    """
    stages = build_feature_stages(features)
    labels = sorted({estimator.getLabelCol() for estimator in estimators})
    examples = examples if partitioned else partition_for_fitting(examples, features)
    with cached(
        PipelineModel(stages).transform(examples).select(*labels, "features")
    ) as vectors:
        if not vectors.count():
            raise NoExamplesError(
                f"There are no examples to learn {', '.join(labels)} from"
            )
        models = run_concurrently(
            examples.sparkSession,
            *(partial(estimator.fit, vectors) for estimator in estimators),
        )
    return [PipelineModel([*stages, model]) for model in models]


def fit(
    examples: DataFrame,
    features: Features,
    estimator: Predictor,
    partitioned: bool = False,
) -> PipelineModel:
    """Fit a single estimator using `fit_estimators`."""
    return fit_estimators(examples, features, [estimator], partitioned)[0]


def get_term_coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the coefficient of each term column in a fitted logistic pipeline."""
    _, assembler, classifier = model.stages
    return dict(
        zip(
            assembler.getInputCols(),
            classifier.coefficients.toArray().tolist(),
            strict=True,
        )
    )


def with_terms_and_score(
    rows: DataFrame, model: PipelineModel, name: str = "score"
) -> DataFrame:
    """Add a logistic pipeline's term columns and positive-class probability without assembling vectors."""
    term_transformer, _, classifier = model.stages
    log_odds = (
        sum(
            F.col(term) * weight
            for term, weight in get_term_coefficients(model).items()
        )
        + classifier.intercept
    )
    return term_transformer.transform(rows).withColumn(name, 1 / (1 + F.exp(-log_odds)))


def with_score(rows: DataFrame, model: PipelineModel, name: str = "score") -> DataFrame:
    """Add a logistic pipeline's positive-class probability."""
    return with_terms_and_score(rows, model, name).select(*rows.columns, name)


class ModelStore:
    """Versioned storage for one model. A version becomes visible only after it is fully written."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self.path = f"{warehouse.root}/models/{name}"

    def save(
        self,
        model: PipelineModel,
        features: Features,
        metrics: Mapping[str, Any] | None = None,
    ) -> None:
        """Save a new model version with its feature definitions and evaluation metrics."""
        version_dir = uuid4().hex
        model.save(f"{self.path}/{version_dir}")
        model_card = {
            "folder": version_dir,
            "features": dict(features),
            "metrics": dict(metrics or {}),
        }
        commit_version(
            self.spark,
            self.path,
            model_card,
            after=read_latest_version(self.spark, self.path),
        )

    def exists(self) -> bool:
        """Return whether any version has been saved."""
        return read_latest_version(self.spark, self.path) is not None

    def card(self) -> dict[str, Any]:
        """Return the latest version's model card: its folder, features and metrics."""
        model_card = read_latest_version(self.spark, self.path)
        if not model_card:
            raise FileNotFoundError(f"No model has been saved at {self.path}")
        return model_card

    def load(self) -> PipelineModel:
        """Load the latest model version."""
        return PipelineModel.load(f"{self.path}/{self.card()['folder']}")
