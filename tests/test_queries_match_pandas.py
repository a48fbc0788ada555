"""Compare profile, report and run summary queries with pandas reference implementations."""

import re
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pandas.testing import assert_frame_equal

from creditloom import APPLICATIONS, LOANS
from creditloom.queries import applications, preparation, profiles, runs
from creditloom.session import run_concurrently
from tests.support import compute_pairwise_auc

FEATURES, CONTINUOUS, COLUMNS = map(
    list, (LOANS.features, LOANS.continuous, LOANS.columns)
)
NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)", re.ASCII | re.IGNORECASE
)
PANDAS_IMPLEMENTATIONS = {}


def register_pandas_implementation(query):
    return lambda implementation: PANDAS_IMPLEMENTATIONS.setdefault(
        query, implementation
    )


def records_to_df(records):
    return pd.DataFrame(list(records))


def load_loans(table, name="settled_loans"):
    return table(name)[["loan_id", *COLUMNS]].replace([np.inf, -np.inf], np.nan)


@register_pandas_implementation(applications.rename_columns)
def renamed(table):
    raw_df = table("loan_applications").drop(columns=["mixed_type_col", "applied_at"])
    return raw_df.rename(columns=APPLICATIONS.renames)


def parse_applications(table):
    def parse_number(value):
        return (
            float(value)
            if value and NUMBER_PATTERN.fullmatch(value.strip())
            else np.nan
        )

    df = renamed(table).sort_values("row_id")
    return df.assign(**df[COLUMNS].map(parse_number))


def fills(df):
    return {
        c: df[c].median() if c in CONTINUOUS else df[c].mode().min() for c in FEATURES
    }


def validate_applications(table):
    """Return imputed applications with their first invalid feature and validation outcome."""
    df = parse_applications(table)
    has_valid_label = df.credit_risk.isin([0, 1])
    imputed_counts = df[FEATURES].isna().sum(axis=1) * has_valid_label
    df = df.fillna(fills(df[has_valid_label]))
    is_invalid = ~pd.DataFrame(
        {c: df[c].isin(LOANS.allowed_codes[c]) for c in LOANS.coded}
    )
    conditions = [~has_valid_label, is_invalid.any(axis=1), df.duplicated(COLUMNS)]
    outcome = np.select(
        conditions, ["bad_target", "bad_code", "duplicates"], "final_rows"
    )
    return df.assign(
        fate=outcome, feature=is_invalid.idxmax(axis=1), cells_filled=imputed_counts
    )


def summarize_classes(df):
    by_class = df.groupby("credit_risk")
    means = by_class[CONTINUOUS].mean().add_prefix("mean_")
    return means.assign(
        n_rows=by_class.size(), pct=100 * by_class.size() / len(df)
    ).reset_index()


def filter_valid_scores(scores):
    return scores[scores.true_label.isin([0, 1]) & scores.probability.between(0, 1)]


def compute_auc_by_group(scores, by):
    groups = [
        (key, group)
        for key, group in scores.groupby(by)
        if group.true_label.nunique() == 2
    ]
    return pd.Series(
        {key: compute_pairwise_auc(g.true_label, g.probability) for key, g in groups}
    )


def load_valid_predictions(table):
    return filter_valid_scores(table("test_scores")).query("predicted_label in (0, 1)")


@register_pandas_implementation(applications.preview_applications)
def first_five(table):
    preview_df = table("loan_applications").nsmallest(5, "row_id")
    return preview_df.drop(columns=["branch_id", "applied_at"]).assign(
        place=range(1, 6)
    )


@register_pandas_implementation(applications.missing_report)
def gaps(table):
    is_missing = parse_applications(table)[FEATURES].isna()
    report = pd.DataFrame(
        {"n_missing": is_missing.sum(), "missing_pct": 100 * is_missing.mean()}
    )
    return report.query("n_missing > 0").reset_index(names="feature")


@register_pandas_implementation(applications.imputation_report)
def filled_values(table):
    df = parse_applications(table).query("credit_risk in (0, 1)")
    report = pd.DataFrame(
        {"fill_value": fills(df), "n_missing": df[FEATURES].isna().sum()}
    )
    return report.query("n_missing > 0").reset_index(names="feature")


@register_pandas_implementation(applications.domain_violations)
def invalid_codes(table):
    invalid_df = validate_applications(table).query("fate == 'bad_code'")
    invalid_df = invalid_df.assign(
        invalid_value=invalid_df.apply(lambda row: row[row.feature], axis=1)
    )
    counts = (
        invalid_df.groupby(["feature", "invalid_value"])
        .size()
        .reset_index(name="n_rows")
    )
    return counts.assign(feature_rows=counts.groupby("feature").n_rows.transform("sum"))


@register_pandas_implementation(applications.cleaning_losses_by_branch)
def losses(table):
    df = validate_applications(table)
    counts = pd.get_dummies(df.fate).assign(
        original_rows=1, cells_filled=df.cells_filled
    )
    return counts.groupby(df.branch_id, dropna=False).sum().reset_index()


@register_pandas_implementation(applications.good_and_bad_borrowers)
def clean_classes(table):
    return summarize_classes(validate_applications(table).query("fate == 'final_rows'"))


@register_pandas_implementation(profiles.class_means)
def settled_classes(table):
    return summarize_classes(load_loans(table))


@register_pandas_implementation(preparation.keep_complete_valid_loans)
def sound_loans(table):
    complete_df = load_loans(table).dropna()
    return complete_df[
        complete_df[list(LOANS.coded)].isin(LOANS.allowed_codes).all(axis=1)
    ]


@register_pandas_implementation(preparation.assemble_features)
def assembled(table):
    df = load_loans(table)
    vectors = df[FEATURES].to_numpy(object, na_value=None)
    return df[["loan_id", "credit_risk"]].assign(features=list(vectors))


@register_pandas_implementation(preparation.impute_fitted_medians)
def filled_holdout(table):
    return load_loans(table, "holdout_loans").fillna(load_loans(table).median())


@register_pandas_implementation(preparation.balanced_class_weights)
def weights(table):
    df = load_loans(table)[["loan_id", "credit_risk"]]
    return df.assign(weight=len(df) / (2 * df.groupby("credit_risk").transform("size")))


@register_pandas_implementation(preparation.split_summary)
def split_sizes(table):
    splits = {"train": load_loans(table), "test": load_loans(table, "holdout_loans")}
    return records_to_df(
        {
            "split": split,
            "credit_risk": label,
            "n_rows": n,
            "class_pct": 100 * n / len(df),
        }
        | {"split_pct": 100 * len(df) / sum(map(len, splits.values()))}
        for split, df in splits.items()
        for label, n in df.credit_risk.value_counts().items()
    )


@register_pandas_implementation(profiles.table_profile)
def shapes(table):
    def profile_table(name):
        df = table(name).rename(columns=APPLICATIONS.renames)
        return {
            "table_name": name,
            "n_rows": len(df),
            "n_columns": df.shape[1],
            "n_missing_cells": df.isna().sum().sum(),
            "n_duplicate_rows": df.duplicated(COLUMNS).sum(),
        }

    return records_to_df(
        map(profile_table, ("loan_applications", "settled_loans", "holdout_loans"))
    )


@register_pandas_implementation(profiles.code_counts)
def codes(table):
    categorical_df = load_loans(table)[[*LOANS.coded, "credit_risk"]]
    unpivoted_df = categorical_df.melt(var_name="column_name", value_name="code")
    counts = unpivoted_df.value_counts(dropna=False).reset_index(name="n_rows")
    return counts.assign(pct=100 * counts.n_rows / len(load_loans(table)))


@register_pandas_implementation(profiles.collinear_pairs)
def redundant(table):
    df = load_loans(table)[FEATURES]
    corr_matrix = df.assign(
        amount_per_month=df.amount / df.duration.replace(0, np.nan),
        age_at_end=df.age + df.duration / 12,
        debt_burden=df.installment_rate * df.duration,
    ).corr()
    pairs = (
        corr_matrix.abs().where(np.triu(np.ones(corr_matrix.shape, bool), 1)).stack()
    )
    return (
        pairs[pairs > 0.8]
        .rename_axis(["feature_a", "feature_b"])
        .reset_index(name="abs_r")
    )


@register_pandas_implementation(profiles.target_correlations)
def strongest(table):
    r = load_loans(table)[FEATURES].corrwith(load_loans(table).credit_risk)
    rankings = {"signed": r.nlargest(15), "absolute": r[CONTINUOUS].abs().nlargest(5)}
    return records_to_df(
        {"ranking": ranking, "feature": feature, "place": rank, "r": r[feature]}
        for ranking, top_features in rankings.items()
        for rank, feature in enumerate(top_features.index, 1)
    )


def compute_iqr_bounds(table, multiplier):
    values = load_loans(table)[CONTINUOUS]
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    return values, q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


@register_pandas_implementation(profiles.outlier_report)
def outliers(table):
    def build_report(multiplier):
        values, q1, q3, low, high = compute_iqr_bounds(table, multiplier)
        counts = {"n_low": (values < low).sum(), "n_high": (values > high).sum()}
        fences = {"q1": q1, "q3": q3, "lower_fence": low, "upper_fence": high}
        return pd.DataFrame({"multiplier": multiplier, **fences, **counts})

    return pd.concat([build_report(1.5), build_report(3)]).reset_index(names="feature")


@register_pandas_implementation(profiles.box_stats)
def boxes(table):
    values, q1, q3, low, high = compute_iqr_bounds(table, 1.5)
    lower = values[values >= low].min().clip(upper=q1)
    upper = values[values <= high].max().clip(q3)
    stats = {"median": values.median(), "lower_whisker": lower, "upper_whisker": upper}
    outlier_counts = {
        "n_below": (values < lower).sum(),
        "n_above": (values > upper).sum(),
    }
    return pd.DataFrame(stats | outlier_counts).reset_index(names="feature")


@register_pandas_implementation(profiles.scaling_report)
def moments(table):
    raw_df = load_loans(table)[FEATURES]
    stages = {"raw_": raw_df, "scaled_": (raw_df - raw_df.mean()) / raw_df.std(ddof=0)}
    stats = [
        df.agg(["mean", "std", "min", "max"]).T.add_prefix(p)
        for p, df in stages.items()
    ]
    return pd.concat(stats, axis=1).reset_index(names="feature")


@register_pandas_implementation(runs.cv_versus_test)
def generalisation(table):
    fold_aucs = compute_auc_by_group(
        filter_valid_scores(table("fold_scores")), ["run_id", "fold"]
    ).groupby(level=0)
    cv_stats = {
        "n_folds": fold_aucs.size(),
        "cv_auc_mean": fold_aucs.mean(),
        "cv_auc_std": fold_aucs.std(ddof=0),
    }
    test_aucs = compute_auc_by_group(
        filter_valid_scores(table("test_scores")), "run_id"
    )
    return pd.DataFrame(cv_stats).assign(test_auc=test_aucs).reset_index(names="run_id")


def load_runs_newest_first(table):
    return table("training_runs").sort_values(
        ["started_at", "run_id"], ascending=[False, True]
    )


@register_pandas_implementation(runs.tuning_uplift)
def gains(table):
    join_keys = ["experiment_id", "model_name"]
    runs_df = load_runs_newest_first(table)
    runs_df = runs_df.assign(
        auc=runs_df.run_id.map(
            compute_auc_by_group(load_valid_predictions(table), "run_id")
        )
    ).dropna()
    latest_df = runs_df.drop_duplicates([*join_keys, "tuned"]).set_index(join_keys)
    default_df, tuned_df = (
        latest_df[latest_df.tuned.eq(is_tuned)][["run_id", "auc"]]
        for is_tuned in (False, True)
    )
    pairs = default_df.add_prefix("default_").join(
        tuned_df.add_prefix("tuned_"), how="inner"
    )
    return pairs.assign(
        improvement=100 * (pairs.tuned_auc - pairs.default_auc)
    ).reset_index()


@register_pandas_implementation(runs.write_run_manifests)
def manifests(table):
    folds_by_run = filter_valid_scores(table("fold_scores")).groupby("run_id")
    test_df = load_valid_predictions(table)
    params_df = table("run_entries").query("entry_kind == 'param'")
    counts = {
        "n_params": params_df.groupby("run_id").entry_key.nunique(),
        "class_1": folds_by_run.true_label.sum(),
        "cv_folds": folds_by_run.fold.nunique(),
        "fp": test_df.query("true_label < predicted_label").groupby("run_id").size(),
        "fn": test_df.query("true_label > predicted_label").groupby("run_id").size(),
    }
    finished_ids = table("training_runs").query("run_status == 'finished'").run_id
    result = (
        pd.DataFrame(counts)
        .reindex(finished_ids)
        .fillna(0)
        .assign(auc_roc=compute_auc_by_group(test_df, "run_id"))
    )
    return result.assign(threshold_met=result.auc_roc >= 0.75).reset_index()


@pytest.fixture(scope="module")
def table(larger_data_dir):
    return cache(lambda name: pd.read_parquet(f"{larger_data_dir}/{name}.parquet"))


@pytest.fixture(scope="module")
def results(spark, larger_data_dir):
    dfs = run_concurrently(
        spark, lambda q: q(spark, larger_data_dir).toPandas(), PANDAS_IMPLEMENTATIONS
    )
    return dict(zip(PANDAS_IMPLEMENTATIONS, dfs, strict=True))


@pytest.mark.parametrize(
    "query", PANDAS_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_pandas_implementation(results, table, query):
    expected = PANDAS_IMPLEMENTATIONS[query](table)
    columns = list(expected.columns)
    actual, expected = (
        df[columns].sort_values(columns[:2], ignore_index=True)
        for df in (results[query], expected)
    )
    assert len(expected) > 0
    assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9)


def test_saved_label_mapping_matches_encoded_rows(spark, data_dir, out):
    encoded_df = applications.encode_labels(spark, data_dir, out)
    mapping = pd.read_parquet(f"{out}/label_codes").set_index("label").code.to_dict()
    assert (
        mapping
        == dict(encoded_df.select("label_text", "label_code").collect())
        == {"0": 0, "1": 1}
    )
