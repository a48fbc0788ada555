"""Resumable, staged pipeline from raw applications to an evaluated model.

Each stage writes to a subdirectory named after it. A marker there tracks the stage's status: it is
set to unfinished before the stage writes anything, and to finished after its last write. It also
records the stage's lineage, so output made stale by an upstream stage is never reused.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.ml.catalog import DEFAULT_MODEL, Grid, grid_points
from creditloom.operators.sampling import (
    TEST,
    TRAIN,
    check_fold_count,
    check_test_share,
)
from creditloom.plans.cleaning import run_cleaning
from creditloom.plans.evaluation import run_evaluation
from creditloom.plans.preparation import run_preparation
from creditloom.plans.training import run_training
from creditloom.sources import files
from creditloom.sources.storage import is_complete
from creditloom.sources.versions import identify
from creditloom.spec import APPLICATIONS, CV_FOLDS, SEED, TEST_SHARE, TableSpec

logger = logging.getLogger(__name__)

STAGES = ("clean", "prepare", "train", "evaluate")

_STAGE_MARKER_SCHEMA = "finished boolean, n_rows bigint, made_from string"
# For each skippable stage, the output that the next stage reads.
_STAGE_OUTPUTS = {"clean": "table", "prepare": "splits"}


@dataclass(frozen=True)
class StageResult:
    """A stage's outcome (``ran``, ``reused`` or ``not_reached``) and output row count."""

    stage: str
    outcome: str
    n_rows: int | None


def run_stages(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    spec: TableSpec = APPLICATIONS,
    model_name: str = DEFAULT_MODEL,
    n_folds: int = CV_FOLDS,
    grid: Grid | None = None,
    skip_cleaning: bool = False,
    skip_preparation: bool = False,
    stop_after: str = STAGES[-1],
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> list[StageResult]:
    """Run the clean, prepare, train and evaluate stages, raising on the first failure.

    The seed controls both the split and model training. A stage can only be skipped if it finished
    in an earlier run with the same output directory. Skipping preparation also requires that it
    ran on the current clean table with the same seed and test share.
    """
    grid_points(model_name, grid)
    check_fold_count(n_folds)
    check_test_share(test_share)
    if stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; choose from {STAGES}")
    clean_path = _stage_output_path(output_dir, "clean")
    splits_path = _stage_output_path(output_dir, "prepare")

    def resolve_spec() -> TableSpec:
        return spec.within(spark.read.parquet(clean_path).columns)

    def compute_lineage(stage: str) -> str | None:
        if stage != "prepare":
            return None
        _, fingerprint = identify(spark.read.parquet(clean_path))
        return f"clean table {fingerprint}, seed {seed}, test share {test_share}"

    def clean(stage_dir: str) -> int:
        return run_cleaning(spark, input_path, stage_dir, spec).count()

    def prepare(stage_dir: str) -> int:
        split_options = {"test_share": test_share, "seed": seed}
        return run_preparation(
            spark,
            clean_path,
            stage_dir,
            resolve_spec(),
            store_scaled=False,
            **split_options,
        ).count()

    def train(stage_dir: str) -> int:
        train_path = files.split_path(splits_path, TRAIN)
        manifest = run_training(
            spark,
            train_path,
            stage_dir,
            resolve_spec(),
            model_name,
            n_folds,
            grid,
            seed,
        )
        return manifest.first()["dataset"]["n_samples"]

    def evaluate(stage_dir: str) -> int:
        model_path = f"{output_dir}/train/model"
        test_path = files.split_path(splits_path, TEST)
        return run_evaluation(
            spark, model_path, test_path, stage_dir, resolve_spec()
        ).first()["n_rows"]

    skip_flags = {"clean": skip_cleaning, "prepare": skip_preparation}
    results = []
    for stage, stage_fn in zip(STAGES, (clean, prepare, train, evaluate), strict=True):
        if STAGES.index(stage) > STAGES.index(stop_after):
            result = StageResult(stage, "not_reached", None)
        elif skip_flags.get(stage):
            result = _reuse_stage(spark, output_dir, stage, compute_lineage(stage))
        else:
            result = _run_stage(
                spark, output_dir, stage, compute_lineage(stage), stage_fn
            )
        logger.info("stage %s: %s, %s rows", stage, result.outcome, result.n_rows)
        results.append(result)
    return results


def read_splits(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the unscaled train and test splits written by a pipeline run."""
    splits_path = _stage_output_path(output_dir, "prepare")
    return files.read_split(spark, splits_path, TRAIN), files.read_split(
        spark, splits_path, TEST
    )


def _run_stage(
    spark: SparkSession,
    output_dir: str,
    stage: str,
    lineage: str | None,
    stage_fn: Callable[[str], int],
) -> StageResult:
    def write_marker(**fields: object) -> None:
        files.store_json(
            files.dict_to_frame(spark, fields, _STAGE_MARKER_SCHEMA),
            _stage_marker_path(output_dir, stage),
        )

    write_marker(finished=False)
    n_rows = stage_fn(f"{output_dir}/{stage}")
    write_marker(finished=True, n_rows=n_rows, made_from=lineage)
    return StageResult(stage, "ran", n_rows)


def _reuse_stage(
    spark: SparkSession, output_dir: str, stage: str, lineage: str | None
) -> StageResult:
    marker_path = _stage_marker_path(output_dir, stage)
    if is_complete(spark, marker_path) and is_complete(
        spark, _stage_output_path(output_dir, stage)
    ):
        marker = files.read_json(spark, marker_path, _STAGE_MARKER_SCHEMA).first()
        if marker["finished"]:
            if marker["made_from"] != lineage:
                reason = (
                    f"it was made from {marker['made_from']}, and not from {lineage}"
                )
                raise ValueError(f"cannot skip stage {stage!r}: {reason}")
            return StageResult(stage, "reused", marker["n_rows"])
    raise FileNotFoundError(
        f"cannot skip stage {stage!r}: no finished output in {output_dir}"
    )


def _stage_marker_path(output_dir: str, stage: str) -> str:
    return f"{output_dir}/{stage}/receipt"


def _stage_output_path(output_dir: str, stage: str) -> str:
    return f"{output_dir}/{stage}/{_STAGE_OUTPUTS[stage]}"
