"""Test the return values, output files and error handling of end-to-end jobs."""

import json
import math
import random
from pathlib import Path

import pandas as pd
import pytest

from creditloom import APPLICATIONS, cli, commands
from creditloom.ml.trees import Forest
from creditloom.operators.features import DERIVED_FEATURES, add_derived_features
from creditloom.plans.stages import run_stages
from creditloom.queries import (
    applications,
    scoring,
)
from creditloom.sources.files import read_split, write_csv
from creditloom.sources.tables import table_path
from tests import made_up
from tests.support import (
    read_csv_report,
    compute_pairwise_auc,
)

SMALL_GRIDS = {
    "logistic_regression": {"c": (0.1,), "class_weight": ("balanced", "none")},
    "decision_tree": {"max_depth": (1, 3)},
    "random_forest": {"n_trees": (2, 4), "max_depth": (3,)},
}


def list_dir_names(*path) -> set[str]:
    return {child.name for child in Path(*path).iterdir()}


def compute_saved_predictions_auc(*path) -> float:
    predictions_pdf = read_csv_report(*path, "predictions")
    return compute_pairwise_auc(predictions_pdf.true_label, predictions_pdf.probability)


def evaluate_twice(spark, data_dir, output_dir):
    scoring.evaluate_saved_models(spark, data_dir, output_dir)
    return scoring.evaluate_saved_models(spark, data_dir, output_dir)


def test_prepare_stage_is_not_reused_when_input_or_seed_changes(
    spark, data_dir, tmp_path
):
    other_tables = {
        "loan_applications": made_up.generate_applications(random.Random(0), 60)
    }
    other_dir = made_up.write_tables(tmp_path / "in", other_tables)
    output_dir = str(tmp_path / "out")

    def run_prepare_stage(input_dir, **options):
        raw_path = table_path(input_dir, "loan_applications")
        return run_stages(spark, raw_path, output_dir, stop_after="prepare", **options)[
            1
        ].outcome

    run_prepare_stage(data_dir)
    assert run_prepare_stage(data_dir, skip_preparation=True) == "reused"
    for input_dir, options in (
        (data_dir, {"skip_cleaning": True, "seed": 1}),
        (other_dir, {}),
    ):
        with pytest.raises(ValueError, match="cannot skip stage 'prepare'"):
            run_prepare_stage(input_dir, skip_preparation=True, **options)


def test_cli_cleans_csv_and_returns_nonzero_on_failure(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(commands, "build_session", lambda: spark)
    raw_pdf = pd.DataFrame(made_up.generate_applications(random.Random(0), 60))[
        list(APPLICATIONS.raw_columns)
    ]
    raw_pdf.to_csv(tmp_path / "raw.csv", index=False)

    assert cli.main(["clean", str(tmp_path / "raw.csv"), out]) == 0
    assert read_csv_report(out, "summary").original_rows.item() == 60
    assert (
        cli.main(["run", str(tmp_path / "absent.csv"), out, "--model", "decision_tree"])
        == 1
    )
