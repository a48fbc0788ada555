"""Files, versions, run logs and scratch space. The broken CSV text is made up for the tests."""

import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditloom.operators.small import create_local_table
from creditloom.sources import files, scratch
from creditloom.sources.deliveries import DeliveredFiles, read_lines, unpack_deliveries
from creditloom.sources.tables import read_table
from tests import made_up
from tests.support import collect_sorted_rows

RUN_ENTRIES_SCHEMA = "run_id bigint, entry_kind string, entry_key string, value_num double, value_text string"


def test_write_csv_produces_standard_csv_and_overwrites_existing_output(spark, out):
    rows = list(
        enumerate(
            [
                *made_up.CSV_EDGE_CASE_NOTES,
                "NULL",
                '\\"',
                "\n",
                "\ufeffx",
                "a\0b",
                "x" * 50_000,
            ]
        )
    )
    df = create_local_table(spark, rows, "id int, note string")
    files.write_csv(df.withColumn("note", F.lit("earlier")), out)
    files.write_csv(df, out)
    assert collect_sorted_rows(files.read_csv(spark, out, df.schema)) == rows

    parsed_rows = []
    for part_file in Path(out).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as handle:
            parsed_rows += [
                (int(row["id"]), row["note"]) for row in csv.DictReader(handle)
            ]
    assert sorted(parsed_rows) == rows


def test_csv_input_is_read_as_strings_with_missing_tokens_as_null(spark, tmp_path):
    (tmp_path / "raw.csv").write_text('a,b\n 01 ,N/A\n"1,0",null \n#N/A,x\n')
    df = files.read_input(spark, str(tmp_path / "raw.csv"))
    assert collect_sorted_rows(df) == [(" 01 ", None), ("1,0", "null "), (None, "x")]


def test_missing_input_raises_file_not_found(spark, out):
    for read_fn in (files.read_input, read_lines, files.read_text_csv):
        with pytest.raises(FileNotFoundError):
            read_fn(spark, out)


def test_deliveries_map_columns_by_header_and_reject_only_malformed_files(
    spark, tmp_path
):
    contents = {
        "plain.csv": "a,b\n1,2\n\n3\n",
        "windows.csv": '\ufeff"b",x,a\r\n"say ""4""",?,"NA"\r\n',
        "long.csv": "a,b\n5,6\n7,8,9\n",
        "open.csv": 'a\n\n5\n"6\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    deliveries = DeliveredFiles(read_lines(spark, str(tmp_path)))

    parsed_df = deliveries.rows(["a", "b"])
    assert collect_sorted_rows(parsed_df, "a", "b") == [
        ("1", "2"),
        ("3", None),
        (None, 'say "4"'),
    ]
    report = collect_sorted_rows(
        deliveries.report(["a", "b"]), "file_id", "absent_columns", "first_broken_line"
    )
    assert [(Path(path).name, *rest) for path, *rest in report] == [
        ("long.csv", "", 3),
        ("open.csv", "b", 4),
        ("plain.csv", "", None),
        ("windows.csv", "", None),
    ]


def test_line_numbers_are_preserved_across_part_files_and_input_splits(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = session.range(1, 5001).selectExpr(
        "7 AS file_id", "id AS line_no", "md5(string(id)) AS line_text"
    )
    unpack_deliveries(lines_df.repartition(5), out)
    assert len(list(Path(out).glob("file_id=7/part-*"))) > 1
    assert collect_sorted_rows(read_lines(session, out)) == collect_sorted_rows(
        lines_df
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outside_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        inside_path = get_first_input_file(
            scratch.materialize(spark.range(3), "inside")
        )
        assert inside_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert inside_path.exists()
    assert not inside_path.exists()
    assert outside_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
