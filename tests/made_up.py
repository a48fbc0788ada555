"""Generators for small lending tables with edge cases. All data, valid or not, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from creditloom.sources.tables import RAW_TEXT_COLUMNS, SCHEMAS, table_path
from creditloom.spec import APPLICATIONS, LOANS

INVALID_NUMERIC_VALUES = [
    None,
    "",
    "?",
    "nan",
    "NULL",
    "1d",
    "0x1p3",
    "1_000",
    "1,000",
    "1 2",
    "２",
    "1\u200b",
]
NUMBER_FORMATS = ["{}"] * 6 + [" {}\t", "\u00a0{}\u3000", "+{}", "0{}", "{}E+00"]
CSV_EDGE_CASE_NOTES = [
    'say "no"',
    "a,b",
    "tail\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    " x ",
    '"',
    '""',
    "#x",
    "📎",
]
BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)


def write_parquet_file(path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, tables: dict[str, list[dict]], n_files: int = 3) -> str:
    """Write each table as a directory of Parquet part files and return the data directory."""
    for table_name, rows in tables.items():
        for part in range(n_files):
            write_parquet_file(
                f"{table_path(data_dir, table_name)}/{part}.parquet",
                table_name,
                rows[part::n_files],
            )
    return str(data_dir)


def generate_loans(rng: random.Random, loan_ids) -> list[dict]:
    """Generate typed loans with missing values, invalid codes, duplicates and a learnable label."""
    rows = []
    for loan_id in loan_ids:
        row = _generate_loan(rng)
        for name in LOANS.features:
            if rng.random() < 0.02:
                row[name] = rng.choice(
                    [None, math.nan, math.inf, -math.inf, -0.0, 7.0, 900.5]
                )
        if rows and rng.random() < 0.1:
            row = dict(rng.choice(rows))
        rows.append(
            row
            | {"loan_id": loan_id, "branch_id": rng.choice([None, 1, 1, 2, loan_id])}
        )
    return rows


def generate_applications(rng: random.Random, n_rows: int) -> list[dict]:
    """Generate raw applications; about 25% duplicate one record with varied number formatting."""
    template_loan = _generate_loan(rng)
    return [
        _to_raw_fields(
            rng, template_loan if rng.random() < 0.25 else _generate_loan(rng)
        )
        | {"row_id": 7 * row_id, "branch_id": rng.choice([None, 1, 1, 2, 3])}
        | {
            "applied_at": rng.choice(
                [None, _generate_timestamp(rng), _generate_timestamp(rng)]
            )
        }
        for row_id in range(n_rows)
    ]


def _generate_loan(rng):
    row = {
        name: float(rng.choice(codes)) for name, codes in LOANS.allowed_codes.items()
    }
    row |= {name: float(rng.randint(1, 4)) for name in LOANS.continuous}
    row["duration"], row["age"] = float(rng.randrange(0, 49, 6)), float(
        rng.randint(19, 70)
    )
    row["amount"] = round(rng.lognormvariate(7.5, 0.8), 2)
    latent_score = row["checking_account"] - row["duration"] / 20 + rng.gauss(0, 1)
    return row | {"credit_risk": int(latent_score > 0.5)}


def _to_raw_fields(rng, loan):
    fields = {
        "mixed_type_col": rng.choice(CSV_EDGE_CASE_NOTES + INVALID_NUMERIC_VALUES)
    }
    for raw_name, name in zip(
        APPLICATIONS.raw_columns, APPLICATIONS.columns, strict=True
    ):
        number_text = rng.choice([f"{loan[name]:.10g}", str(float(loan[name]))])
        fields[raw_name] = rng.choice(NUMBER_FORMATS).format(number_text)
        if rng.random() < 0.03:
            out_of_domain = (
                ["-5", "9e4"]
                if name in LOANS.continuous
                else ["7", "1.5", "-INF", "Infinity"]
            )
            fields[raw_name] = rng.choice(INVALID_NUMERIC_VALUES + out_of_domain)
    return fields


def _lines(rng):
    def format_csv_line(fields):
        texts = [(field or "").replace("\r", "").replace("\n", "") for field in fields]
        needs_quotes = [
            bool({",", '"'} & set(text)) or rng.random() < 0.05 for text in texts
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            q if n else t for t, n, q in zip(texts, needs_quotes, quoted, strict=True)
        )

    def generate_csv_lines(columns, n_rows):
        rows = generate_applications(rng, n_rows)
        return [format_csv_line(columns)] + [
            format_csv_line([row.get(name, "x") for name in columns]) for row in rows
        ]

    default_columns = list(RAW_TEXT_COLUMNS)
    reordered_csv = generate_csv_lines(default_columns[::-1], 15)
    files = [
        generate_csv_lines(default_columns, 120) + ["", " \t", "1,12", ","],
        ["\ufeff" + reordered_csv[0], *reordered_csv[1:]],
        reordered_csv,
        generate_csv_lines(["extra", "Kredit", *default_columns[1:-1]], 10),
        generate_csv_lines(default_columns, 0),
        generate_csv_lines(default_columns, 4) + ['1,"cut off', "," * 30],
        generate_csv_lines(default_columns, 4) + ["," * len(default_columns)],
    ]
    return [
        {
            "file_id": file_id,
            "line_no": file_id - 3 + 9000 * line_index,
            "line_text": text,
        }
        for file_id, lines in enumerate(files)
        for line_index, text in enumerate(lines)
    ]


def _generate_requests(rng):
    rows = [
        loan
        | {
            "request_id": index // 3,
            "revision": index % 3 + 1,
            "submitted_at": _generate_timestamp(rng),
        }
        for index, loan in enumerate(generate_loans(rng, range(120)))
        if rng.random() < 0.6
    ]
    return rows + rng.choices(rows, k=20)


def _generate_scorecard(rng, model_key):
    reference_loan = _generate_loan(rng)
    return {
        "model_key": model_key,
        "intercept": rng.gauss(0, 1),
        "fill_values": [reference_loan[name] + 1 for name in LOANS.features],
        "centers": [reference_loan[name] for name in LOANS.features],
        "scales": [reference_loan[name] + 50 for name in LOANS.features],
        "weights": [rng.gauss(0, 0.5) for _ in LOANS.features],
    }


def _generate_training_run(rng, run_id):
    model_names = [
        "logistic_regression",
        "decision_tree",
        "random_forest",
        "Decision_Tree",
        None,
    ]
    return {
        "run_id": run_id,
        "experiment_id": rng.choice([1, 1, 1, 2, 3, run_id]),
        "model_name": rng.choice(model_names),
        "tuned": rng.choice([True, True, False, False, None]),
        "run_status": rng.choice(["finished", "finished", "failed", "Finished"]),
        "started_at": _generate_timestamp(rng),
    }


def _generate_test_score(rng):
    run_id = rng.choice([2, rng.randint(1, 36), rng.randint(1, 12)])
    label = 1 if run_id % 9 == 0 else rng.randint(0, 1)
    noisy_score = (0.5 * label + rng.random()) / 1.5
    nearest_quarter = round(noisy_score * 4) / 4
    nearest_tenth = round(noisy_score, 1)
    score_variants = [
        0.5,
        nearest_quarter,
        noisy_score,
        1 - noisy_score,
        float(label),
        nearest_tenth,
    ]
    probability = score_variants[run_id % len(score_variants)]
    return {
        "run_id": run_id,
        "fold": rng.randint(0, 2),
        "loan_id": rng.randint(1, 60),
        "true_label": rng.choice([label] * 30 + [None, -1]),
        "predicted_label": rng.choice([int(probability > 0.5)] * 30 + [None, 2]),
        "probability": rng.choice([probability] * 60 + [None, math.nan, -1.0, 1.5]),
        "scored_at": _generate_timestamp(rng),
    }


def _generate_timestamp(rng):
    return BASE_TIMESTAMP + timedelta(
        hours=12 * rng.randint(0, 5), microseconds=rng.choice([0, -1])
    )
