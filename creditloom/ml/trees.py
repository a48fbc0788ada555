"""Gini decision trees and random forests, stored as a DataFrame of nodes.

A single tree is an MLlib regression tree on the 0/1 label. Its variance is half its Gini impurity,
so the splits are the same, and a leaf predicts its fraction of good loans. MLlib's classification
trees would merge sibling leaves with the same majority class, which coarsens the probabilities.
MLlib assembles all nodes in one JVM, so forests are trained by ``forest_growth`` instead.

A split never depends on its descendants. A shallower tree, one with a larger minimum split, or a
forest with fewer trees is therefore a subset of a larger model, and is scored by pruning it.
"""

from __future__ import annotations

import math
import random
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import ratio_or_zero
from creditloom.ml.base import Classifier, Learner
from creditloom.ml.forest_growth import binned_blocks, find_cut_points, grow_forest
from creditloom.ml.gini import SplitRules
from creditloom.ml.packed_nodes import unpack_node_table
from creditloom.ml.training_set import TrainingSubset, TrainingSet
from creditloom.ml.tree_scoring import PruningLimits, add_leaf_probabilities
from creditloom.operators.small import report_row_number, create_local_table
from creditloom.session import run_concurrently
from creditloom.sources.scratch import enable_checkpoints, materialize, scratch_path
from creditloom.spec import SEED

# MLlib's maximum tree depth, used when no depth limit is set.
MAX_SUPPORTED_DEPTH = 30
# MLlib assembles trees in one JVM, and an unlimited tree grows with the number of training rows.
MAX_FIT_ROWS = 1_000_000
# Limit on the combined worst-case node count of single trees that are trained concurrently.
_MAX_NODES_PER_BATCH = 16_000_000
# Every training job includes all splits since the last checkpoint, and deep levels have many.
_SHALLOW_DEPTH = 10
_LEVELS_PER_CHECKPOINT = 4
# Rounding in weighted sums gives a pure node a tiny impurity, which must not count as a gain.
_MIN_GAIN = 1e-14

_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"
)


class _SharedFitInput(NamedTuple):
    """Training input reused across class weights and leaf sizes. Only forests bin their rows."""

    examples: TrainingSubset
    cut_points: np.ndarray | None = None
    blocks: DataFrame | None = None


@dataclass(frozen=True)
class Tree(Learner):
    """A single decision tree, without bootstrapping or feature subsampling.

    Attributes:
        max_depth: maximum tree depth, or ``None`` for ``MAX_SUPPORTED_DEPTH``.
        min_split: minimum number of rows required to split a node.
        min_leaf: minimum number of rows in each child of a split.
        class_weight: ``balanced`` or ``none``.
        max_bins: number of quantiles from which a feature's split thresholds are chosen.
        max_fit_rows: maximum number of training rows. Larger inputs are downsampled by a seeded
            hash of their ids, stratified by class. All rows are still scored.
    """

    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    class_weight: str = "none"
    max_bins: int = 32
    seed: int = SEED
    max_fit_rows: int = field(default=MAX_FIT_ROWS, kw_only=True)

    def __post_init__(self) -> None:
        n_trees, depth, min_split = self.cut()
        sizes = (
            n_trees,
            depth,
            min_split - 1,
            self.min_leaf,
            self.max_fit_rows,
            self.max_bins - 1,
        )
        if min(sizes) < 1 or depth > MAX_SUPPORTED_DEPTH:
            raise ValueError(f"tree sizes are out of range: {self}")

    def cut(self) -> PruningLimits:
        """Return the pruning limits for these hyperparameters."""
        return PruningLimits(
            1,
            MAX_SUPPORTED_DEPTH if self.max_depth is None else self.max_depth,
            self.min_split,
        )

    def family(self) -> Hashable:
        sampling_params = (self.seed, self.max_fit_rows)
        return (
            type(self),
            self.min_leaf,
            self.class_weight,
            self.max_bins,
            sampling_params,
        )

    @classmethod
    def covering(cls, family: Sequence[Tree]) -> Tree:
        largest_ensemble = max(family, key=lambda learner: learner.cut().n_trees)
        _, depths, min_splits = zip(*[learner.cut() for learner in family], strict=True)
        return replace(
            largest_ensemble, max_depth=max(depths), min_split=min(min_splits)
        )

    def fit_classifier(self, examples: TrainingSubset) -> TreeClassifier:
        return self._fit(self._input(examples))

    @classmethod
    def fit_folds(
        cls, training: TrainingSet, fits: Sequence[tuple[Tree, int]]
    ) -> list[TreeClassifier]:
        def get_input_key(tree: Tree, fold: int) -> Hashable:
            return type(tree), fold, tree.max_fit_rows, tree.seed, tree.max_bins

        def prepare_input(fit: tuple[Tree, int]) -> _SharedFitInput:
            tree, fold = fit
            return tree._input(training.without(fold))

        spark = training.spark
        fits_by_key = {get_input_key(*fit): fit for fit in fits}
        prepared = run_concurrently(spark, prepare_input, fits_by_key.values())
        inputs = dict(zip(fits_by_key, prepared, strict=True))
        return run_concurrently(
            spark, lambda fit: fit[0]._fit(inputs[get_input_key(*fit)]), fits
        )

    def has_few_scores(self) -> bool:
        return self.cut().n_trees == 1

    def _tree_seed(self, tree: int) -> int:
        return random.Random(f"{self.seed}/{tree}").getrandbits(62)

    def _input(self, examples: TrainingSubset) -> _SharedFitInput:
        return _SharedFitInput(examples.at_most(self.max_fit_rows, self.seed))

    def _fit(self, fit_input: _SharedFitInput) -> TreeClassifier:
        return TreeClassifier(self._grow(fit_input.examples), self.cut())

    def _grow(self, examples: TrainingSubset) -> DataFrame:
        """Fit the tree, save it to shared storage and return its nodes."""
        training = examples.training
        depth = self.cut().depth
        train_df = examples.in_fixed_layout().for_mllib(self.class_weight)
        max_nodes = 2 * min(
            2**depth, math.ceil(examples.class_sizes.total() / self.min_leaf)
        )
        enable_checkpoints(training.spark)
        regressor = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy="all",
            maxDepth=depth,
            minInstancesPerNode=self.min_leaf,
            minInfoGain=_MIN_GAIN,
            maxBins=self.max_bins,
            weightCol="weight",
            cacheNodeIds=True,
            checkpointInterval=_LEVELS_PER_CHECKPOINT if depth > _SHALLOW_DEPTH else -1,
            seed=self._tree_seed(0),
        )
        path = scratch_path(train_df.sparkSession, "trees")
        with training.fit_slots.hold(share=max_nodes / _MAX_NODES_PER_BATCH):
            regressor.fit(train_df).save(path)
        saved_df = train_df.sparkSession.read.schema(_SAVED_NODES_SCHEMA).parquet(
            f"{path}/data"
        )
        return saved_df.select("treeID", "nodeData.*").selectExpr(
            "treeID AS tree",
            "id AS node",
            "leftChild AS left_child",
            "rightChild AS right_child",
            "split.featureIndex AS feature_index",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "rawCount AS n_rows",
            "prediction AS good_share",
            "if(leftChild < 0, 0, gain * impurityStats[0]) AS impurity_drop",
        )


@dataclass(frozen=True)
class Forest(Tree):
    """A random forest using bootstrap samples and about sqrt(n_features) features per split.

    Each task routes a block of rows through ``trees_per_part`` trees at a time. Neither that
    setting nor the cluster affects the result, which is determined by the data and the seed.
    """

    n_trees: int = 100
    trees_per_part: int = 25

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.trees_per_part < 1:
            raise ValueError(f"tree sizes are out of range: {self}")

    def cut(self) -> PruningLimits:
        return super().cut()._replace(n_trees=self.n_trees)

    def _input(self, examples: TrainingSubset) -> _SharedFitInput:
        sample = super()._input(examples).examples
        hashed_df = sample.with_hashes(self.seed)
        n_rows = sample.class_sizes.total()
        cut_points = find_cut_points(hashed_df, self.max_bins)
        return _SharedFitInput(
            sample, cut_points, binned_blocks(hashed_df, n_rows, cut_points)
        )

    def _fit(self, fit_input: _SharedFitInput) -> TreeClassifier:
        examples, cut_points, blocks = fit_input
        weights = examples.class_weights(self.class_weight)
        seeds = np.array(
            [self._tree_seed(tree) for tree in range(self.n_trees)], np.uint64
        )
        rules = SplitRules(cut_points, weights, seeds, *self.cut()[1:], self.min_leaf)
        with examples.training.fit_slots.hold():
            packed = grow_forest(
                blocks, examples.class_sizes.total(), rules, self.trees_per_part
            )
        return TreeClassifier(unpack_node_table(packed), self.cut(), packed)


class TreeClassifier(Classifier, MLReadable, MLWritable):
    """A fitted tree or forest that predicts the mean fraction of good loans in a row's leaves.

    ``nodes`` has one row per ``tree`` and ``node``; the root is 0. A row goes to ``left_child``
    if its feature is at most ``threshold``; leaves have negative child ids. A newly trained forest
    also holds the same nodes in ``packed`` form and uses those for scoring.
    """

    cut = Param(
        Params._dummy(), "cut", "number of trees, depth and minimum split in use"
    )

    def __init__(
        self,
        nodes: DataFrame | None = None,
        cut: Sequence[int] = (),
        packed: DataFrame | None = None,
    ) -> None:
        super().__init__()
        self.nodes, self.packed = nodes, packed
        self._set(cut=list(cut))

    def add_probabilities(
        self, df: DataFrame, column: str, variants: Sequence[Tree] | None = None
    ) -> DataFrame:
        limits = (
            [variant.cut() for variant in variants] if variants else [self._own_cut()]
        )
        return add_leaf_probabilities(df, self.nodes, limits, column, self.packed)

    def explain(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return feature importances: impurity decrease, normalized per tree and then averaged."""
        splits = self.nodes.filter(
            f"left_child >= 0 AND n_rows >= {self._own_cut().min_split}"
        )
        gains = splits.groupBy("tree", "feature_index").agg(
            F.sum("impurity_drop").alias("drop")
        )
        tree_total = F.sum("drop").over(Window.partitionBy("tree"))
        normalized_gains = (
            gains.withColumn("share", F.col("drop") / tree_total)
            .groupBy("feature_index")
            .agg(F.sum("share").alias("share"))
        )
        names = create_local_table(
            spark, enumerate(features), "feature_index int, feature string"
        )
        importance = ratio_or_zero(
            F.col("share"), F.sum("share").over(Window.partitionBy())
        )
        return (
            names.join(normalized_gains, "feature_index", "left")
            .select("feature", importance.alias("importance"))
            .withColumn("place", report_row_number([F.desc("importance"), "feature"]))
        )

    def write(self) -> DefaultParamsWriter:
        return _TreeWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TreeReader(cls)

    def _own_cut(self) -> PruningLimits:
        return PruningLimits(*self.getOrDefault(self.cut))


class _TreeWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.nodes.write.parquet(f"{path}/nodes")


class _TreeReader(DefaultParamsReader):
    def load(self, path: str) -> TreeClassifier:
        classifier = super().load(path)
        # Materialize a copy so the loaded model still works if its path is overwritten.
        classifier.nodes = materialize(
            self.sparkSession.read.parquet(f"{path}/nodes"), "nodes"
        )
        return classifier
