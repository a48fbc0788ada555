"""CSV, JSON and Parquet I/O for job inputs and outputs. All writers overwrite existing output."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.csv_text import DIALECT
from creditloom.functions.expressions import nested_literal
from creditloom.functions.text import numeric_label
from creditloom.operators.cleaning import ensure_unique_ids, parse_numbers, text_columns
from creditloom.operators.sampling import SPLIT
from creditloom.session import run_concurrently
from creditloom.sources.extracts import Extracts
from creditloom.sources.scratch import materialize
from creditloom.sources.storage import require_path
from creditloom.spec import TableSpec


def read_input(spark: SparkSession, path: str, what: str = "input") -> DataFrame:
    """Read a job's input as CSV strings if the path ends in ``.csv``, otherwise as Parquet."""
    require_path(spark, path, what)
    if path.rstrip("/").lower().endswith(".csv"):
        return read_text_csv(spark, path)
    return spark.read.parquet(path)


def read_labelled(
    spark: SparkSession, path: str, spec: TableSpec, what: str
) -> DataFrame:
    """Read the id, features and integer target from a cleaned Parquet or CSV table.

    Input that needs parsing or id generation is materialized to a scratch table. Jobs scan it
    repeatedly, and filtering on an id hashed from many computed columns overwhelms the optimizer.
    """
    input_df = read_input(spark, path, what)
    typed_df = ensure_unique_ids(parse_numbers(input_df, spec.columns), spec)
    label = numeric_label(F.col(spec.target)).alias(spec.target)
    labelled_df = typed_df.select(spec.id_column, *spec.features, label)
    is_prepared = spec.id_column in input_df.columns and not {
        *text_columns(input_df)
    } & {*spec.columns}
    return labelled_df if is_prepared else materialize(labelled_df, "typed")


def read_text_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files as string columns. Missing-value tokens and absent fields become null.

    A record with extra fields raises an error; use ``extracts`` to reject its file and continue.
    """
    return Extracts(spark, path, line_breaks=line_breaks).rows()


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header. Text is preserved, but null and '' both become empty."""
    df.write.csv(path, mode="overwrite", lineSep="\n", emptyValue="", **DIALECT)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match the schema."""
    require_path(spark, path, "CSV data")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # Only string columns can contain line breaks; without them, large files stay splittable.
    has_string_columns = any(field.dataType.typeName() == "string" for field in schema)
    return spark.read.csv(
        path,
        schema,
        multiLine=has_string_columns,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
        **DIALECT,
    )


def write_reports(output_dir: str, reports: Mapping[str, DataFrame]) -> None:
    """Write each report as CSV under its name. The writes are independent and run concurrently."""
    if reports:
        spark = next(iter(reports.values())).sparkSession
        run_concurrently(
            spark,
            lambda name: write_csv(reports[name], f"{output_dir}/{name}"),
            reports,
        )


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_json(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as JSON Lines, including null fields, and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return read_json(df.sparkSession, path, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON with an explicit schema, failing on records that do not match it."""
    require_path(spark, path, "JSON records")
    return spark.read.json(path, schema, mode="FAILFAST")


def dict_to_frame(
    spark: SparkSession, record: Mapping[str, Any], schema: str
) -> DataFrame:
    """Convert a nested dict, such as a manifest, to a single-row DataFrame."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(nested_literal(record, schema)))
    )


def store_splits(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, partitioned by train/test split, and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=SPLIT)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def split_path(path: str, split: str) -> str:
    """Return the partition directory that ``store_splits`` writes for a split."""
    return f"{path}/{SPLIT}={split}"


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split without scanning the other split's files."""
    return read_input(spark, split_path(path, split), f"the {split} split")
