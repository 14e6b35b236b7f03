"""Ingest the source files that sites deliver to a landing directory.

Files are named `site<site_id>-file<file_id>-<name>`, where `file_id` is unique and increases in delivery
order. Parsers output rows with a `rejection` column, which is null for data rows. A file that cannot be
loaded produces a single row containing only its identifiers and the rejection. This way, a single pass
over the files yields both the data and the list of rejected files.
"""

import functools
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from pithead.sinks.problems import write_issues
from pithead.storage import materialize

FILE_KEY = ["file_id", "site_id", "file_name"]
REJECTED_FILE_SCHEMA = "file_id bigint, site_id bigint, file_name string, reason string"
BYTE_ORDER_MARK = "\ufeff"
LARGE_FILE_BYTES = 16 * 1024 * 1024

# Compressed files are assumed to expand to COMPRESSION_RATIO times their size on disk.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst|zstd|lz4|snappy|deflate)$"
COMPRESSION_RATIO = 32

_PLAIN_FILE_PATTERN = r"(?i)\.(sql|csv|txt)\z"
_SOURCE_FILE_PATTERN = r"\Asite(-?\d+)-file(-?\d+)-"


class SourceFiles:
    """Reader for the files under `paths`. Fails fast if a path does not exist.

    Small files are read whole, which avoids a shuffle. Files larger than `large_file_bytes` are read line by line
    in parallel. If given, `site_id` is the default site for files that do not follow the naming convention.
    Pass the largest file's `estimate_uncompressed_bytes` as `largest_bytes`, if known, to save a file listing scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        site_id: int | None = None,
        large_file_bytes: int = LARGE_FILE_BYTES,
        largest_bytes: int | None = None,
    ):
        self._spark = spark
        self._paths = [paths] if isinstance(paths, str) else list(paths)
        self._site_id = site_id
        size_factor = when(
            col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN), COMPRESSION_RATIO
        ).otherwise(1)
        self._is_large = col("_metadata.file_size") * size_factor > large_file_bytes
        self._is_plain = col("_metadata.file_name").rlike(_PLAIN_FILE_PATTERN)
        self._all_small = (
            largest_bytes is not None and largest_bytes <= large_file_bytes
        )
        self._files = spark.read.load(
            self._paths, format="binaryFile", recursiveFileLookup=True
        )

    def small_files(self) -> DataFrame:
        """Return one row per small file, with its full `content`.

        Plain text is read as binary. The text reader opens files much more slowly, so it is only used for files
        that may be compressed.
        """
        may_be_compressed = ~self._is_large & ~self._is_plain
        path = col("_metadata.file_path")
        files_df = self._files.filter(~self._is_large & self._is_plain).select(
            path, col("content").cast("string")
        )
        if not (
            self._all_small_and_plain or self._files.filter(may_be_compressed).isEmpty()
        ):
            text_df = self._spark.read.text(
                self._paths, wholetext=True, recursiveFileLookup=True
            )
            files_df = files_df.union(
                text_df.filter(may_be_compressed).select(path, "value")
            )
        return self.identified(files_df)

    def has_large_files(self) -> bool:
        """Return whether any file exceeds the size threshold, using only the file listing."""
        return not (
            self._all_small
            or self._all_small_and_plain
            or self._files.filter(self._is_large).isEmpty()
        )

    def large_file_lines(self) -> DataFrame:
        """Return one row per `line` of the large files; `split` and `line_no` give the order within a `file_path`.

        Line numbers are consecutive within a split and are not comparable across reads.
        """
        lines_df = self._spark.read.text(
            self._paths, lineSep="\n", recursiveFileLookup=True
        )
        return lines_df.filter(self._is_large).select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )

    def identified(self, files_df: DataFrame) -> DataFrame:
        """Add `file_id`, `site_id` and `file_name`, parsed from `file_path`. Too expensive to run per line."""
        # The path is a URI, so escape plus signs to keep url_decode from turning them into spaces.
        name = url_decode(
            replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
        )
        site_id, file_id = (
            regexp_extract(name, _SOURCE_FILE_PATTERN, group).try_cast("bigint")
            for group in (1, 2)
        )
        name_error = raise_error(
            concat(name, lit(" is not named site<id>-file<id>-<name>; pass a site_id"))
        )
        return files_df.withColumns(
            {
                "file_id": coalesce(file_id, xxhash64("file_path")),
                "site_id": coalesce(
                    site_id, name_error if self._site_id is None else lit(self._site_id)
                ),
                "file_name": regexp_replace(name, _SOURCE_FILE_PATTERN, ""),
            }
        )

    @functools.cached_property
    def _all_small_and_plain(self) -> bool:
        """Whether all files are small plain text. Listing scans are serial, so this common case uses only one."""
        return self._files.filter(self._is_large | ~self._is_plain).isEmpty()


def estimate_uncompressed_bytes(path: str, stored_bytes: int) -> int:
    """Estimate a file's uncompressed size in bytes."""
    return stored_bytes * (
        COMPRESSION_RATIO if re.search(COMPRESSED_FILE_PATTERN, path) else 1
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def rejection(is_rejected: Column, reason: Column) -> Column:
    """Build the `rejection` column: a struct of the file key and reason, or null if the file is accepted."""
    return when(is_rejected, struct(*FILE_KEY, reason.alias("reason"))).alias(
        "rejection"
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows of the parser output, excluding rejections."""
    return parsed_df.filter(col("rejection").isNull()).drop("rejection")


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per rejected file, with `file_id`, `site_id`, `file_name` and `reason`."""
    return parsed_df.filter(col("rejection").isNotNull()).select("rejection.*")


def load_parsed(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Materialize the parser output once, record rejections with `write_rejected_files`, and return the data rows."""
    materialized_df = materialize(parsed_df, "parsed-files")
    write_rejected_files(rejected_files(materialized_df), folder)
    return accepted_rows(materialized_df)


def write_rejected_files(rejected_df: DataFrame, folder: str) -> DataFrame:
    """Add all `rejected` files to the list in `<folder>/rejected_files`, and return them as stored."""
    return write_issues(rejected_df, f"{folder}/rejected_files", "Rejected files")
