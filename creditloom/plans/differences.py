"""Job that computes the diff between two stored versions of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.cleaning import numeric_columns
from creditloom.operators.differences import get_changed_cells, diff_rows
from creditloom.sources import files
from creditloom.sources.versions import VersionStore
from creditloom.spec import APPLICATIONS


def run_version_diff(
    spark: SparkSession,
    versions_dir: str,
    old_name: str,
    new_name: str,
    output_dir: str,
    key: str = APPLICATIONS.id_column,
) -> DataFrame:
    """Compare two named versions cell by cell, and return the stored differences.

    The versions must have the same columns, and all non-key columns must be numeric. Writes
    ``cells`` (Parquet) and ``summary`` (counts of added, removed, changed and unchanged rows).
    """
    store = VersionStore(spark, versions_dir)
    old_df = store.restore(old_name)
    new_df = store.restore(new_name)
    value_columns = old_df.drop(key).columns
    if unmatched_columns := {*old_df.columns} ^ {*new_df.columns}:
        raise ValueError(
            f"only one of the versions has the columns {sorted(unmatched_columns)}"
        )
    if not {*value_columns} <= {*numeric_columns(old_df)} & {*numeric_columns(new_df)}:
        raise ValueError("only versions with numeric columns can be compared")

    diff_df = get_changed_cells(
        diff_rows(old_df, new_df, key, value_columns), key, value_columns
    )
    cell_changes_df = files.store_table(diff_df, f"{output_dir}/cells")
    counts = {
        change_type: F.count_if(F.col("change") == change_type)
        for change_type in ("added", "removed", "changed")
    }
    counts["unchanged"] = old_df.count() - counts["removed"] - counts["changed"]
    row_changes_df = cell_changes_df.select(key, "change").distinct()
    summary_df = row_changes_df.agg(
        *[count.alias(change_type) for change_type, count in counts.items()]
    )
    files.write_csv(summary_df, f"{output_dir}/summary")
    return cell_changes_df
