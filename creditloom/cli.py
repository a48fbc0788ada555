"""Command-line interface for running batch jobs from a shell or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from creditloom.commands import Commands
from creditloom.ml.catalog import DEFAULT_MODEL, LEARNERS
from creditloom.plans.cleaning import (
    run_capped_cleaning,
    run_cleaning,
    run_extract_cleaning,
    run_file_cleaning,
)
from creditloom.plans.comparison import run_comparison
from creditloom.plans.differences import run_version_diff
from creditloom.plans.evaluation import run_evaluation, run_scorecard_evaluation
from creditloom.plans.preparation import run_preparation
from creditloom.plans.reproduction import run_recorded, run_reproduction
from creditloom.plans.stages import STAGES, run_stages
from creditloom.plans.study import run_study
from creditloom.plans.training import run_training
from creditloom.spec import APPLICATIONS, LOANS, TableSpec

_PRESETS = {"applications": APPLICATIONS, "loans": LOANS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, preview its result and return the exit code."""
    return _commands().run(argv)


def _commands() -> Commands:
    commands = Commands("creditloom", __doc__)

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add(name, job, *path_args)
        if "spec" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--spec", type=_spec, help="applications, loans, or a JSON file"
            )
        return subparser

    add_command("clean", run_cleaning, "input_path")
    add_command("clean-files", run_file_cleaning, "input_dir")
    clean_extracts = add_command("clean-extracts", run_extract_cleaning, "input_dir")
    add_command("clean-and-cap", run_capped_cleaning, "input_path")
    prepare = add_command("prepare", run_preparation, "input_path")
    train = add_command("train", run_training, "input_path")
    add_command("evaluate", run_evaluation, "model_path", "test_path")
    add_command(
        "evaluate-scorecards", run_scorecard_evaluation, "models_path", "test_path"
    )
    run = add_command("run", run_stages, "input_path")
    compare = add_command("compare", run_comparison, "input_path")
    study = add_command("study", run_study, "input_path")
    record = add_command("record", run_recorded, "input_path")
    add_command("reproduce", run_reproduction).add_argument("run_id", type=int)
    add_command(
        "diff", run_version_diff, "versions_dir", "old_name", "new_name"
    ).add_argument("--key")

    for subparser in (prepare, run, compare, study, record):
        subparser.add_argument("--test-share", type=float)
    for subparser in (prepare, train, run, compare, study, record):
        subparser.add_argument("--seed", type=int)
    clean_extracts.add_argument(
        "--single-line", dest="line_breaks", action="store_false"
    )
    record.add_argument("--model", dest="model_name", choices=LEARNERS)
    record.add_argument(
        "--params", type=json.loads, help='JSON, such as {"n_trees": 50}'
    )
    prepare.add_argument("--unscaled", dest="store_scaled", action="store_false")
    for subparser in (train, run, compare, study):
        subparser.add_argument("--folds", dest="n_folds", type=int)
    for subparser in (train, run):
        subparser.add_argument(
            "--model", dest="model_name", choices=LEARNERS, default=DEFAULT_MODEL
        )
        subparser.add_argument(
            "--grid", type=json.loads, help='JSON, such as {"c": [0.1, 1]}'
        )
    for subparser in (compare, study):
        subparser.add_argument(
            "--grids", type=json.loads, help="JSON: a grid for each model name"
        )
    for subparser in (run, compare):
        subparser.add_argument("--skip-preparation", action="store_true")
    run.add_argument("--skip-cleaning", action="store_true")
    run.add_argument("--stop-after", choices=STAGES)
    compare.add_argument("--models", dest="model_names", nargs="+")
    study.add_argument("--gate", type=float, help="the lowest acceptable test AUC")
    return commands


def _spec(name_or_path: str) -> TableSpec:
    if name_or_path in _PRESETS:
        return _PRESETS[name_or_path]
    try:
        return TableSpec.from_json(Path(name_or_path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
