"""Test CSV parsing and writing. All file contents, including the malformed ones, are synthetic."""

import csv
import io

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from kerbline.errors import MissingInputError
from kerbline.operators.execution import create_local_df
from kerbline.sources.csv_files import scan_csv, write_csv
from kerbline.sources.tables import read_source
from tests.compare import values

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
STRING_SCHEMA = StructType().add("a", "string").add("b", "string").add("c", "string")
CELL_STRATEGY = st.text(
    'aNA ,"\n\r\\#$\N{LINE SEPARATOR}\N{DECIDUOUS TREE}', max_size=6
)


def make_files_df(spark, *contents):
    return create_local_df(
        spark, list(enumerate(contents)), "file_id long, content string"
    )


def test_write_csv_round_trips_values(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\\",
        '\\"',
        " padded\t",
        "#1",
        "NA",
        "007",
        None,
    ]
    df = create_local_df(
        spark, [(text, text, None) for text in texts], "a string, b string, c long"
    )
    assert values(write_csv(df.coalesce(1), str(tmp_path / "out"))) == values(df)


@pytest.mark.parametrize("multiline", [True, False])
def test_scan_csv_normalises_column_names(spark, tmp_path, multiline):
    path = tmp_path / "one.csv"
    content = (
        f'{BOM}Post Code,CrashYear,Note\r\n0870,2020.0,"a ""b"", c"\r\nNA,tbc, NA \r\n'
    )
    path.write_text(content, "utf-8", newline="")
    schema = StructType.fromDDL("crash_year long, post_code string, note string")
    assert values(scan_csv(spark, str(path), schema, multiline)) == [
        (None, None, " NA "),
        (2020, "0870", 'a "b", c'),
    ]


def test_read_source_supports_csv_files(spark, tmp_path):
    (tmp_path / "road_casualties.csv").write_text("Crash_Year,Casualty_Count\n2021,4\n")
    assert values(
        read_source(spark, str(tmp_path), "road_casualties"),
        "crash_year",
        "casualty_count",
    ) == [(2021, 4)]
    with pytest.raises(MissingInputError, match="crash_factors"):
        read_source(spark, str(tmp_path), "crash_factors")


def test_large_partition_is_split_into_ordered_files_and_read_in_parallel(
    spark, tmp_path
):
    note = 'Mill Rd, "old"\nalignment'
    written_df = write_csv(
        spark.range(0, 250_000, 1, 1).withColumn("note", lit(note)),
        str(tmp_path / "out"),
    )
    partition_counts_df = (
        written_df.filter(col("note") == note).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for (size,) in values(partition_counts_df, "count")]
    assert sum(partition_sizes) == 250_000 and len(partition_sizes) > 1

    rows_per_file = [
        list(csv.DictReader(io.StringIO(path.read_text())))
        for path in sorted(tmp_path.glob("out/part-*.csv"))
    ]
    assert [len(rows) for rows in rows_per_file] == [100_000, 100_000, 50_000]
    assert [int(row["id"]) for rows in rows_per_file for row in rows] == list(
        range(250_000)
    )
