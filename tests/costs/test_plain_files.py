"""Check that uncompressed source files bypass the text reader, which is slow to open files."""

import gzip
from unittest import mock

from pithead.sources.deliveries import SourceFiles
from pithead.sources.sql_dump import read_dumps
from tests.builders import assert_rows, write_source_file

TEXT = "\ufeffé\r\nsecond line"


def test_text_reader_is_used_only_for_potentially_compressed_files(
    spark, tmp_path, capsys
):
    folder = write_source_file(tmp_path, 1, 1, TEXT, "readings.csv")
    SourceFiles(spark, folder).small_files().explain()
    assert "FileScan text" not in capsys.readouterr().out
    (tmp_path / "site1-file2-readings.csv.gz").write_bytes(gzip.compress(TEXT.encode()))
    assert_rows(
        SourceFiles(spark, folder).small_files().select("file_id", "content"),
        [(1, TEXT), (2, TEXT)],
    )


def test_reader_selection_scans_listing_once_for_small_uncompressed_files(
    spark, tmp_path
):
    source_files = SourceFiles(
        spark, write_source_file(tmp_path, 1, 1, "-- no logs", "dump.sql")
    )
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "isEmpty", autospec=True, side_effect=df_class.isEmpty
    ) as is_empty_spy:
        read_dumps(source_files)
    assert is_empty_spy.call_count == 1
