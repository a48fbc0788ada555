"""Base classes and shared helpers for learners and fitted classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.ml.preprocessing import prepared_columns
from creditloom.ml.training_set import TrainingSubset, TrainingSet
from creditloom.operators.metrics import predict_label
from creditloom.session import run_concurrently
from creditloom.spec import TableSpec


class Classifier(Transformer):
    """Final pipeline stage: adds ``probability`` and ``predicted_label`` to preprocessed rows."""

    @abstractmethod
    def add_probabilities(
        self,
        df: DataFrame,
        output_column: str,
        variants: Sequence[Learner] | None = None,
    ) -> DataFrame:
        """Add an array column with the positive-class probability per variant sharing this fit.

        Without ``variants``, the array has a single entry for the fitted hyperparameters.
        """

    @abstractmethod
    def explain(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the importance of each feature, with its rank in the ``place`` column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.add_probabilities(dataset, "probability")
            .withColumn("probability", F.col("probability")[0])
            .withColumn("predicted_label", predict_label(F.col("probability")))
            .drop(*prepared_columns(dataset))
        )


class Learner(ABC):
    """Hyperparameters of an unfitted classifier. Subclasses are frozen dataclasses."""

    @abstractmethod
    def fit_classifier(self, subset: TrainingSubset) -> Classifier:
        """Fit only the classifier stage on preprocessed rows."""

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        """Fit the preprocessing and classifier stages as one pipeline on all training rows."""
        subset = training_set.without()
        return PipelineModel([subset.preparer, self.fit_classifier(subset)])

    def refit(
        self, training_set: TrainingSet, fold_classifiers: Sequence[Classifier]
    ) -> PipelineModel:
        """Refit on all training rows. Subclasses may warm-start from ``fold_classifiers``."""
        return self.fit(training_set)

    @classmethod
    def fit_folds(
        cls, training_set: TrainingSet, learner_folds: Sequence[tuple[Learner, int]]
    ) -> list[Classifier]:
        """Fit one classifier per (learner, held-out fold) pair, for learners of this type."""

        def fit_fold(pair: tuple[Learner, int]) -> Classifier:
            learner, fold = pair
            return learner.fit_classifier(training_set.without(fold))

        return run_concurrently(training_set.spark, fit_fold, learner_folds)

    @classmethod
    def packed_scores(
        cls, training_set: TrainingSet, classifiers: Mapping[int, Sequence[Classifier]]
    ) -> DataFrame | None:
        """Return each held-out fold's scores per ``candidate`` in ``PACKED_SCORES_SCHEMA`` format.

        Return None if this learner type does not support packed scores.
        """
        return None

    def has_few_scores(self) -> bool:
        """Return whether the predicted probabilities are expected to have low cardinality."""
        return False

    def family(self) -> Hashable:
        """Return a key grouping the learners that a hyperparameter search can score from one fit."""
        return self

    @classmethod
    def covering(cls, family: Sequence[Learner]) -> Learner:
        """Return the learner whose fitted model can score every member of ``family``."""
        return family[0]


def score_labelled(
    model: PipelineModel,
    df: DataFrame,
    spec: TableSpec,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Score labelled rows and return the columns expected by the evaluation operators."""
    true_label = F.col(spec.target).cast("int").alias("true_label")
    scored = model.transform(df)
    return scored.select(
        *passthrough_columns,
        spec.id_column,
        true_label,
        "probability",
        "predicted_label",
    )


def explain_model(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic model's coefficients or a tree model's importances by feature name."""
    preprocessor, classifier = model.stages
    return classifier.explain(spark, preprocessor.getInputCols())
