"""Tests for SQL dump parsing. All dumps, including the corrupted and malicious ones, are synthetic."""

import gzip
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException

from pithead.session import session_settings
from pithead.sources.deliveries import SourceFiles, load_parsed, rejected_files
from pithead.sources.dump_splitting import split_at_statements
from pithead.sources.sql_dump import (
    MINES,
    parse_accepted_dump_rows,
    parse_dumps,
    read_dumps,
)
from tests.builders import (
    LOG_INSERT,
    assert_rows,
    write_source_file,
    make_files_df,
    collect_tuples,
)
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_rows

VALID_INSERT = LOG_INSERT + "('2025-05-12', 1, 'Day', 10.5, 4.0);"
VALUE_COLUMNS = [
    "tuple_no",
    "date",
    "mine_id",
    "shift",
    "tons_extracted",
    "quality_grade",
]


def test_tuples_are_typed_and_numbered_across_statements(spark):
    dump = (
        "\ufeff"
        + LOG_INSERT
        + "('2025-05-12',1,'a, b',-1,NULL),\r\n  ( '2025-05-13' , 8589934592 , 'NULL' , NULL , .5 ) ; "
        + "INSERT INTO production_logs(x)VALUES('2025-05-14', 2, 'it''s (x); -- y\n', 99999999.990, -99.9);"
    )
    assert collect_tuples(
        parse_accepted_dump_rows(make_files_df(spark, dump)).select(VALUE_COLUMNS)
    ) == [
        (1, "2025-05-12", 1, "a, b", -1, None),
        (2, "2025-05-13", 8589934592, "NULL", None, 0.5),
        (3, "2025-05-14", 2, "it's (x); -- y\n", 99999999.99, -99.9),
    ]


def test_ignores_everything_except_complete_log_inserts(spark):
    ignored_dumps = [
        None,
        "",
        "CREATE TABLE production_logs (a INT); -- the clerk's table",
        f"-- {VALID_INSERT}",
        VALID_INSERT.replace("production_logs", "production_logs_old"),
        VALID_INSERT.lower(),
        VALID_INSERT[:-1],
        LOG_INSERT + "('2025-05-12', 1, 'cut; off",
        "INSERT INTO notes (n) VALUES ('; " + VALID_INSERT.replace("'", "''") + "');",
    ]
    assert parse_dumps(make_files_df(spark, *ignored_dumps)).collect() == []


def test_invalid_tuple_rejects_entire_file(spark):
    invalid_tuples = [
        "('2025-02-30', 1, 'Day', 1, 1)",
        "('2025-5-12', 1, 'Day', 1, 1)",
        "('2025-05-12', NULL, 'Day', 1, 1)",
        "('2025-05-12', 1.0, 'Day', 1, 1)",
        "('2025-05-12', 9223372036854775808, 'Day', 1, 1)",
        "('2025-05-12', 1, NULL, 1, 1)",
        "('2025-05-12', 1, 'Day' 'x', 1, 1)",
        "('2025-05-12', 1, 'Day', '1', 1)",
        "('2025-05-12', 1, 'Day', 1e2, 1)",
        "('2025-05-12', 1, 'Day', -, 1)",
        "('2025-05-12', 1, 'Day', 100000000, 1)",
        "('2025-05-12', 1, 'Day', 1, 4.25)",
        "('2025-05-12', 1, 'Day', 1)",
        "('2025-05-12', 1, 'Day', 1, 1, 1)",
        "('2025-05-12', 1, 'Day', __import__('os').getpid(), 1)",
        "('2025-05-12', 1, 'Day', 1, 1) junk",
        "()",
        f"('2025-05-12', 1; {LOG_INSERT} 'Day', 1, 1)",
    ]
    files = make_files_df(
        spark,
        *[
            f"{VALID_INSERT}{LOG_INSERT}{values};{VALID_INSERT}"
            for values in invalid_tuples
        ],
    )
    assert parse_accepted_dump_rows(files).collect() == []
    assert rejected_files(parse_dumps(files)).count() == len(invalid_tuples)


def test_tables_are_validated_independently(spark):
    mine_insert = (
        "INSERT INTO mines (a, b, c, d, e) VALUES (7, 'K', 'O''Pit', '', 'Active');"
    )
    files = make_files_df(spark, mine_insert + LOG_INSERT + "(1);")
    assert collect_tuples(
        parse_accepted_dump_rows(files, MINES).select(*MINES.columns)
    ) == [(7, "K", "O'Pit", "", "Active")]


def test_parses_long_statements_and_strings_without_truncation(spark):
    bulk_insert = (
        LOG_INSERT + ",".join(["('2025-05-12', 1, 'Day', 1, 1)"] * 50_000) + ";"
    )
    long_string_insert = (
        LOG_INSERT + "('2025-05-12', 1, '" + "x'';" * 200_000 + "', 1, 1);"
    )
    parsed_df = parse_accepted_dump_rows(
        make_files_df(spark, bulk_insert + long_string_insert)
    )
    assert collect_tuples(
        parsed_df.selectExpr("max(tuple_no)", "max(length(shift))")
    ) == [(50_001, 600_000)]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(alphabet="';-(),\\ \r\nNUL$é"), min_size=10))
def test_quoted_strings_round_trip(spark, shifts):
    escaped_shifts = [shift.replace("'", "''") for shift in shifts]
    dump = "".join(
        f"{LOG_INSERT}('2025-05-12', 1, '{shift}', 1, 1);" for shift in escaped_shifts
    )
    assert [
        row.shift
        for row in parse_accepted_dump_rows(make_files_df(spark, dump)).collect()
    ] == shifts


def test_loads_logs_from_folder_and_records_rejected_files(
    spark, tmp_path, tmp_path_factory, caplog
):
    quarantine_dir = tmp_path_factory.mktemp("problems")
    write_source_file(tmp_path / "week 1", 5, 50, VALID_INSERT)
    write_source_file(tmp_path, 6, 60, LOG_INSERT + "(1);", name="100% broken+é.sql")
    (tmp_path / "site7-file70-packed.sql.gz").write_bytes(
        gzip.compress(VALID_INSERT.encode())
    )
    logs = load_parsed(
        read_dumps(SourceFiles(spark, str(tmp_path))), str(quarantine_dir)
    )
    rejected_df = spark.read.parquet(str(quarantine_dir / "rejected_files")).drop("run")
    assert_rows(logs.select("site_id", "file_id"), [(5, 50), (7, 70)])
    assert collect_tuples(rejected_df) == [(60, 6, "100% broken+é.sql", "bad tuple")]
    assert "100% broken+é.sql" in caplog.text


def test_filename_without_site_prefix_requires_site_id(spark, tmp_path):
    path = tmp_path / "logs.sql"
    path.write_text(VALID_INSERT)
    assert collect_tuples(
        read_dumps(SourceFiles(spark, str(path), site_id=3)).select("site_id")
    ) == [(3,)]
    with pytest.raises(PySparkException, match="pass a site_id"):
        read_dumps(SourceFiles(spark, str(path))).collect()


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        SourceFiles(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("split_bytes", [97, 400])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    for file_id, site_id, _, content in generate_edge_case_rows(seed=split_bytes)[
        "dump_files"
    ]:
        write_source_file(tmp_path, site_id, file_id, content)
    whole_file_df = read_dumps(SourceFiles(spark, str(tmp_path)))
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        split_df = read_dumps(SourceFiles(spark, str(tmp_path), large_file_bytes=200))
    assert_same_table(
        *(
            df.withColumn("rejection", df["rejection.reason"])
            for df in (split_df, whole_file_df)
        )
    )


def test_splits_only_at_statement_boundaries(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices("'';;--\n\n\na", k=400)) + "\n" for _ in range(30)]
    for file_id, text in enumerate(texts):
        write_source_file(tmp_path, 1, file_id, text)
    source_files = SourceFiles(spark, str(tmp_path), large_file_bytes=0)
    chunks = source_files.identified(
        split_at_statements(source_files.large_file_lines(), block_lines=3)
    )
    chunks = chunks.orderBy("piece_no").collect()

    for file_id, text in enumerate(texts):
        contents = [
            chunk.content
            for chunk in chunks
            if chunk.file_id == file_id and chunk.content
        ]
        assert "".join(contents) == text
        split_offsets = {
            len("".join(contents[:count])) for count in range(1, len(contents))
        }
        assert len(split_offsets) > 3
        assert split_offsets <= set(find_statement_ends(text))


def find_statement_ends(text):
    state = "code"
    for position, character in enumerate(text):
        if state == "code" and character == ";":
            yield position + 1
        elif state == "code" and text.startswith("--", position):
            state = "comment"
        elif character == "'" and state != "comment":
            state = "string" if state == "code" else "code"
        elif character == "\n" and state == "comment":
            state = "code"
