"""A quality classifier: logistic regression on hashed word n-grams.

Training uses the FTRL-Proximal updates of McMahan et al., "Ad click prediction: a view from
the trenches" (2013). In every round, each shard of the labelled documents runs the updates from
the shared state, and Spark averages the resulting deltas. Scoring is one sparse dot product per
document with a fixed-size weight vector and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.hashing import seeded_hash
from creditloom.llm.arrays import offsets_to_row_indices, row_sums, split_text_batches
from creditloom.llm.corpus import deduplicate_by_id, prepare_texts, to_utf8_bytes
from creditloom.llm.words import (
    ALPHANUMERIC,
    NON_BLANK,
    WORD_BATCH_BYTES,
    build_byte_class_table,
    hash_shingles,
    split_words,
)
from creditloom.sources.scratch import materialize, scratch_scope

ACCEPTANCE_THRESHOLD = 0.7
_INTERCEPT_INDEX = 0
_REPEATED_WORD_HASH = np.uint64(0)


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of up to ``longest`` words, hashed to ``2 ** bits`` features.

    Runs of punctuation count as words because they indicate markup and spam. Multi-word n-grams
    equal to the one two words earlier share a feature, so repetition is learned for any word.
    A feature's value is the square root of its relative frequency in the text, which L2-normalizes
    the n-gram vector. Feature 0 is the intercept.
    """

    bits: int = 18
    longest: int = 2

    def rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield CSR arrays (feature indices, values, row offsets) for consecutive batches of texts."""
        byte_classes = build_byte_class_table(ALPHANUMERIC, NON_BLANK)
        n_buckets = np.uint64((1 << self.bits) - 1)
        for batch in split_text_batches(
            [pa.record_batch({"text": texts})], WORD_BATCH_BYTES
        ):
            words = split_words(batch["text"], byte_classes)
            hashes = words.hashes()
            keys = [np.arange(len(batch)) << self.bits | _INTERCEPT_INDEX]
            for size in range(1, self.longest + 1):
                ngrams, offsets = hash_shingles(hashes, words.offsets, size)
                row_ids = offsets_to_row_indices(offsets)
                if size > 1:
                    ngrams[2:][
                        (ngrams[2:] == ngrams[:-2]) & (row_ids[2:] == row_ids[:-2])
                    ] = _REPEATED_WORD_HASH
                buckets = (ngrams >> np.uint64(32)) * n_buckets >> np.uint64(32)
                keys.append(row_ids << self.bits | 1 + buckets.view(np.int64))
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            features = keys & (1 << self.bits) - 1
            offsets = np.append(
                np.flatnonzero(features == _INTERCEPT_INDEX), len(features)
            )
            ngram_totals = np.maximum(row_sums(counts, offsets) - 1, 1)
            values = np.sqrt(counts / np.repeat(ngram_totals, np.diff(offsets)))
            values[offsets[:-1]] = 1.0
            yield features, values, offsets


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and FTRL-Proximal hyperparameters.

    At most ``max_rows`` labelled documents are sampled by a seeded hash of their id. They are
    partitioned into shards of about ``shard_rows``. Each shard targets ``shard_rows`` updates in
    each of the ``rounds``, making up to ``max_passes`` passes over its documents. ``alpha`` and
    ``beta`` set the per-feature learning rates, and ``l1`` and ``l2`` the regularization strengths.
    """

    max_rows: int = 50_000
    shard_rows: int = 4_000
    rounds: int = 3
    max_passes: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.5
    l2: float = 0.01
    seed: int = 42

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the sums of adjusted gradients and of squared gradients."""
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier whose scores depend only on the text."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null or blank texts use only the intercept."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = [
                row_sums(self.weights[features] * values, offsets)
                for features, values, offsets in self.features.rows(texts)
            ]
            return pa.array(_logistic(np.concatenate([np.empty(0), *margins])))

        return probability(to_utf8_bytes(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = {"bits": [self.features.bits], "longest": [self.features.longest]}
        spark.createDataFrame(
            pa.table({**row, "weights": [self.weights]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Read a saved model."""
        row = spark.read.parquet(path).first()
        return cls(NgramFeatures(row.bits, row.longest), np.array(row.weights))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    featurizer: NgramFeatures = NgramFeatures(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a text classifier on 0/1 document labels. The result is the same on any cluster.

    Labels that are null, are not 0 or 1, or match no document are ignored. Duplicate ids use their
    highest label. With no valid labels, every text scores 0.5.
    """
    spark = docs.sparkSession
    state = np.zeros((2, 1 << featurizer.bits))
    with scratch_scope(spark):
        texts = prepare_texts(docs, id_column, text_column)
        doc_labels = labels.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(label_column).cast("double").alias("label"),
        )
        doc_labels = deduplicate_by_id(
            doc_labels.filter("label IN (0, 1)"), "doc_id", "label"
        )
        matched_labels = doc_labels.join(
            texts.select("doc_id"), "doc_id", "left_semi"
        ).withColumn("draw", seeded_hash(F.col("doc_id"), config.seed))
        sample = F.broadcast(matched_labels.orderBy("draw").limit(config.max_rows))
        examples = materialize(texts.join(sample, "doc_id"), "examples")
        n_shards = math.ceil(examples.count() / config.shard_rows)
        for _ in range(config.rounds if n_shards else 0):
            state = _train_round(examples, n_shards, state, config, featurizer)
    return QualityModel(featurizer, config.weights(*state))


def score_documents(
    docs: DataFrame,
    model: QualityModel,
    accepted_score: float = ACCEPTANCE_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's doc_id, score and predicted (1 if score >= ``accepted_score``).

    Null and empty texts are scored too. Null ids are dropped and rows are deduplicated by id.
    """
    texts = prepare_texts(docs, id_column, text_column)
    scored = texts.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= accepted_score).cast("int")
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    accepted_score: float = ACCEPTANCE_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter documents by score, preserving all columns. Skip the filter if all weights are zero."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    return (
        docs.filter(model.score(text_column) >= accepted_score)
        if model.weights.any()
        else docs
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_round(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    config: TrainingConfig,
    featurizer: NgramFeatures,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        delta = _run_updates(shard.sort_by("draw"), state, config, featurizer) - state
        feature_ids = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            [feature_ids, *delta[:, feature_ids].copy()],
            ["feature", "gradient", "square"],
        )

    sharded_examples = examples.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    )
    shards = sharded_examples.repartitionById(n_shards, "shard").groupBy("shard")
    deltas = shards.applyInArrow(
        train_shard, "feature long, gradient double, square double"
    )
    feature_ids, *sums = (
        deltas.groupBy("feature").sum("gradient", "square").toArrow().columns
    )
    new_state = state.copy()
    new_state[:, feature_ids.to_numpy()] += (
        np.array([total.to_numpy() for total in sums]) / n_shards
    )
    return new_state


def _run_updates(
    shard: pa.Table,
    state: np.ndarray,
    config: TrainingConfig,
    featurizer: NgramFeatures,
) -> np.ndarray:
    rows = [
        (features[start:end], values[start:end])
        for features, values, offsets in featurizer.rows(shard["text"].combine_chunks())
        for start, end in pairwise(offsets)
    ]
    grad_sums, sq_grad_sums = state = state.copy()
    for _ in range(min(config.max_passes, max(1, config.shard_rows // len(rows)))):
        for (features, values), label in zip(
            rows, shard["label"].to_pylist(), strict=True
        ):
            prev_sq_sums = sq_grad_sums[features]
            weights = config.weights(grad_sums[features], prev_sq_sums)
            gradient = (_logistic(weights @ values) - label) * values
            sq_grad_sums[features] = new_sq_sums = prev_sq_sums + gradient * gradient
            inverse_lr_delta = (
                np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums)
            ) / config.alpha
            grad_sums[features] += gradient - inverse_lr_delta * weights
    return state
