"""Test raw CSV ingestion. All input files, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from creditloom import TableSpec
from creditloom.sources import files
from tests.support import collect_sorted_rows

SPEC = TableSpec(
    id_column="id",
    features=("age", "kind", "phone"),
    continuous=("age",),
    target="paid",
    allowed_codes={"kind": (1, 2), "phone": (1, 2)},
    renames={"alter": "age", "lebensalter": "age"},
)


@pytest.fixture
def inbox(tmp_path):
    def write_csv_files(**contents: str) -> str:
        input_dir = tmp_path / "in.csv"
        input_dir.mkdir(exist_ok=True)
        for name, content in contents.items():
            (input_dir / f"{name}.csv").write_bytes(content.encode())
        return str(input_dir)

    return write_csv_files


def test_preserves_quoted_newlines_and_pads_short_records_with_nulls(spark, inbox):
    result_df = files.read_text_csv(
        spark, inbox(one='a,b,c\n1,"x,\n""y""",3\n\n4\n5,"z\n"\n')
    )
    assert collect_sorted_rows(result_df) == [
        ("1", 'x,\n"y"', "3"),
        ("4", None, None),
        ("5", "z\n", None),
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("record", ["1,2,3", "1,2,"])
def test_extra_fields_raise_error(spark, inbox, record, line_breaks):
    with pytest.raises(SparkRuntimeException, match="does not fit the header"):
        files.read_text_csv(
            spark, inbox(one=f"a,b\n0,0\n{record}\n"), line_breaks
        ).collect()


def test_csv_is_split_across_partitions_when_multiline_is_disabled(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    input_dir = inbox(one="a,b\n" + "".join(f"{n},x\n" for n in range(2000)))
    result_df = files.read_text_csv(session, input_dir, line_breaks=False)
    result_pdf = result_df.selectExpr("spark_partition_id() AS task", "a").toPandas()
    assert result_pdf.task.nunique() > 3 and sorted(map(int, result_pdf.a)) == list(
        range(2000)
    )
