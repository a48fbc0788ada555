"""Ingestion of branch CSV deliveries, which have varying headers and may be malformed.

Spark's CSV reader matches fields by position and cannot reject individual files. Instead, the
files are read as a table of ``(file_id, line_no, line_text)``, each file is validated, and the
fields of valid files are matched by header name. Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions import csv_text
from creditloom.functions.expressions import evaluate_once, nested_literal
from creditloom.sources.scratch import materialize
from creditloom.sources.storage import require_path

# Lines are joined to their header in chunks of this size, so a huge file does not skew the join.
LINES_PER_CHUNK = 250_000


def unpack_deliveries(lines: DataFrame, folder: str) -> None:
    """Write archived lines as text files, with one ``file_id=N`` partition per delivery.

    A delivery that spans multiple tasks is written as consecutive part files.
    """
    sorted_lines = lines.repartitionByRange("file_id", "line_no").sortWithinPartitions(
        "file_id", "line_no"
    )
    sorted_lines.select("file_id", "line_text").write.partitionBy("file_id").text(
        folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as ``(file_id, line_no, line_text)`` rows.

    ``file_id`` is the file's path. In a ``file_id=N`` partition directory it is ``N`` instead,
    and the part files are read in name order as one logical file.
    """
    require_path(spark, folder, "folder of deliveries")
    raw_lines = spark.read.schema("line_text string").text(folder)
    path = F.col("_metadata.file_path")
    # Sort by path length first, so that part 10 follows part 9.
    block_key = F.struct(
        F.length(path).alias("name_length"), path, "_metadata.file_block_start"
    )
    # IDs are consecutive within a file block. Materialize them so they stay stable across reads.
    indexed_lines = materialize(
        raw_lines.select(
            (F.col("file_id") if "file_id" in raw_lines.columns else path).alias(
                "file_id"
            ),
            block_key.alias("_block"),
            F.monotonically_increasing_id().alias("_serial"),
            "line_text",
        ),
        "lines",
    )
    block_stats = indexed_lines.groupBy("file_id", "_block").agg(
        F.max("_serial").alias("_last"), F.count("*").alias("_lines")
    )
    last_line_no = F.sum("_lines").over(Window.partitionBy("file_id").orderBy("_block"))
    offsets = block_stats.select(
        "_block", (last_line_no - F.col("_last")).alias("_shift")
    )
    return indexed_lines.join(materialize(offsets, "line-shifts"), "_block").select(
        "file_id", (F.col("_serial") + F.col("_shift")).alias("line_no"), "line_text"
    )


class DeliveredFiles:
    """Validate and parse delivered CSV files from a DataFrame of their lines.

    The lowest-numbered line of each file is its header. Blank lines are skipped. A line is
    malformed if it has an odd number of quotes or more fields than its header, and one malformed
    line makes the whole file unparsable. ``renames`` maps header names to column names.
    """

    def __init__(
        self, lines: DataFrame, renames: Mapping[str, str] | None = None
    ) -> None:
        self._lines = lines
        headers = lines.groupBy("file_id").agg(
            F.min("line_no").alias("header_line"),
            F.max("line_no").alias("last_line"),
            csv_text.parse_header(
                F.min_by("line_text", "line_no"), renames or {}
            ).alias("names"),
        )
        self._files = materialize(self._check(materialize(headers, "headers")), "files")

    def report(self, expected_columns: Sequence[str]) -> DataFrame:
        """Return one row per file with column and line counts, missing columns and parse errors."""
        missing_columns = F.array_except(
            nested_literal(list(expected_columns), "array<string>"), "names"
        )
        return self._files.select(
            "file_id",
            F.size("names").alias("n_columns"),
            F.array_join(missing_columns, ",").alias("absent_columns"),
            "n_lines",
            "n_broken",
            "n_short",
            "first_broken_line",
            (F.col("n_broken") == 0).alias("parsable"),
        )

    def rows(self, columns: Sequence[str]) -> DataFrame:
        """Return ``file_id`` and the given string columns for each data line of the parsable files.

        Missing columns, missing fields and missing-value tokens are returned as null.
        """
        valid_files = self._files.filter(F.col("n_broken") == 0)
        lines = self._data_lines(
            valid_files.withColumn(
                "places", csv_text.get_column_indices(columns, "names")
            )
        )
        split_lines = lines.withColumn(
            "fields", evaluate_once(csv_text.split_fields(F.col("line_text")))
        )
        selected_fields = evaluate_once(csv_text.select_fields("places", "fields"))
        return split_lines.withColumn("cells", selected_fields).selectExpr(
            "file_id", *csv_text.build_select_exprs(columns)
        )

    def _check(self, headers: DataFrame) -> DataFrame:
        line = F.col("line_text")
        line_checks = self._data_lines(headers).select(
            "file_id",
            "line_no",
            csv_text.has_open_quote(line).alias("unclosed"),
            (csv_text.count_fields(line) - F.size("names")).alias("surplus"),
        )
        is_malformed = F.col("unclosed") | (F.col("surplus") > 0)
        counts = line_checks.groupBy("file_id").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_malformed).alias("n_broken"),
            F.count_if(~is_malformed & (F.col("surplus") < 0)).alias("n_short"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_broken_line"),
        )
        return headers.join(counts, "file_id", "left").fillna(
            0, ["n_lines", "n_broken", "n_short"]
        )

    def _data_lines(self, file_metadata: DataFrame) -> DataFrame:
        """Return the non-blank, non-header lines joined to their file's metadata."""

        def get_chunk_id(line_no_col: str) -> Column:
            return F.expr(f"{line_no_col} div {LINES_PER_CHUNK}")

        chunk_ids = F.explode(
            F.sequence(get_chunk_id("header_line"), get_chunk_id("last_line"))
        )
        return (
            self._lines.filter(~csv_text.is_blank_line(F.col("line_text")))
            .withColumn("stretch", get_chunk_id("line_no"))
            .join(
                file_metadata.withColumn("stretch", chunk_ids), ["file_id", "stretch"]
            )
            .filter(F.col("line_no") > F.col("header_line"))
        )
