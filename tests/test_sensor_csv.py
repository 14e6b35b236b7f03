"""Tests for sensor CSV parsing. All input files, including the corrupted ones, are synthetic."""

import pytest

from pithead.session import session_settings
from pithead.sources.deliveries import SourceFiles, rejected_files
from pithead.sources.sensor_csv import (
    REQUIRED_COLUMNS,
    parse_sensor_files,
    read_sensor_files,
    sensor_rows,
)
from tests.builders import (
    SENSOR_HEADER,
    write_source_file,
    make_files_df,
    collect_tuples,
)
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_rows


def readings(spark, *contents):
    return collect_tuples(
        sensor_rows(make_files_df(spark, *contents)).select(REQUIRED_COLUMNS)
    )


def test_columns_are_resolved_by_header_name_per_file(spark):
    reordered_csv = '\ufeff\r\nfuel_consumption,remark,"status",equipment_id,timestamp,status\r\n2.5,x,idle,B,t2,other\r\n'
    assert readings(spark, SENSOR_HEADER + "t1,A,active,1", reordered_csv) == [
        ("t1", "A", "active", 1),
        ("t2", "B", "idle", 2.5),
    ]


def test_parses_quotes_short_lines_and_null_tokens(spark):
    lines = [
        't,"A,1","say ""hi""","1,5"',
        "",
        "t",
        " ",
        "t, A ,NA , 1e1 ,spare",
        'N/A,"",None,nan',
        't,a"b,"cut, off',
    ]
    assert readings(spark, SENSOR_HEADER + "\n".join(lines)) == [
        ("t", "A,1", 'say "hi"', None),
        ("t", None, None, None),
        (" ", None, None, None),
        ("t", " A ", "NA ", 10),
        (None, None, None, None),
        ("t", 'a"b', "cut, off", None),
    ]


def test_rejects_only_files_with_invalid_header(spark):
    files_df = make_files_df(
        spark,
        None,
        "",
        "\n\n",
        SENSOR_HEADER,
        "timestamp,Status,equipment_id\nt,active,A",
    )
    assert sensor_rows(files_df).collect() == []
    assert collect_tuples(rejected_files(parse_sensor_files(files_df))) == [
        (5, 1, "file", "header lacks fuel_consumption,status")
    ]


@pytest.mark.parametrize("split_bytes", [150, 100_000])
def test_split_reads_match_whole_file_reads(spark, tmp_path, split_bytes):
    for file_id, site_id, _, content in generate_edge_case_rows(seed=split_bytes)[
        "sensor_files"
    ]:
        write_source_file(tmp_path, site_id, file_id, content)
    write_source_file(
        tmp_path, 1, 100, "\n" * 400 + (SENSOR_HEADER + "t,A,active,1\n") * 3
    )
    write_source_file(
        tmp_path, 1, 101, "exported today\n" + SENSOR_HEADER + "t,A,active,1\n"
    )
    whole_file_df = read_sensor_files(SourceFiles(spark, str(tmp_path)))
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        split_df = read_sensor_files(
            SourceFiles(spark, str(tmp_path), large_file_bytes=40)
        )
        assert_same_table(
            *(
                df.withColumn("rejection", df["rejection.reason"])
                for df in (split_df, whole_file_df)
            )
        )
