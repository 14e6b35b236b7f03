"""Split large SQL dumps into chunks at statement boundaries, so that they can be parsed in parallel.

A task that starts in the middle of a dump cannot know whether it is inside a string literal. Each block of lines
is therefore scanned for both possible start states, a window over the blocks' two-bit summaries resolves the
actual state, and each block is then split at its first real statement terminator.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    last,
    left,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substr,
    when,
)

from pithead.functions.parsing import is_full_match
from pithead.storage import materialize

BLOCK_LINES = 2_000

_BLOCK_KEY = ["split", "block_no"]
_STRING_OR_COMMENT = r"'[^']*+'|--[^\n]*+"
_ENDS_OUTSIDE_STRING = rf"(?:[^'-]++|{_STRING_OR_COMMENT}|-)*+"
_FIRST_STATEMENT = rf"\A(?:[^';-]++|{_STRING_OR_COMMENT}|-)*+;"


def split_at_statements(
    lines_df: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Group dump lines into chunks (`piece_no`, `content`) that can each be parsed as a standalone dump."""
    blocks_df = materialize(
        lines_df.groupBy(
            "file_path", "split", expr(f"line_no div {block_lines}").alias("block_no")
        ).agg(_concat_ordered(concat("line", lit("\n")), "line_no").alias("text")),
        "dump-blocks",
    )
    text = col("text")
    split_offset = col("cut")
    piece_no = col("piece_no")
    head_and_tail = array(
        struct(
            (piece_no - 1).alias("piece_no"), left(text, split_offset).alias("text")
        ),
        struct(piece_no, substr(text, split_offset + 1).alias("text")),
    )
    return (
        blocks_df.join(_find_split_points(blocks_df), ["file_path", *_BLOCK_KEY])
        .select("file_path", *_BLOCK_KEY, inline(head_and_tail))
        .groupBy("file_path", "piece_no")
        .agg(_concat_ordered(text, *_BLOCK_KEY).alias("content"))
    )


def _find_split_points(blocks_df: DataFrame) -> DataFrame:
    """Return the offset of each block's first statement terminator (0 if none) and the `piece_no` of the remainder."""
    text_from_code = col("text")
    text_from_string = concat(lit("'"), "text")
    summaries_df = blocks_df.select(
        "file_path",
        *_BLOCK_KEY,
        (~is_full_match(text_from_code, _ENDS_OUTSIDE_STRING)).alias("open_from_code"),
        (~is_full_match(text_from_string, _ENDS_OUTSIDE_STRING)).alias(
            "open_from_string"
        ),
        length(regexp_extract(text_from_code, _FIRST_STATEMENT, 0)).alias(
            "cut_from_code"
        ),
        greatest(
            length(regexp_extract(text_from_string, _FIRST_STATEMENT, 0)) - 1, lit(0)
        ).alias("cut_from_string"),
    )
    # Each block preserves the in-string state, toggles it, or resets it to a fixed value. The state after a block
    # is therefore the value of the most recent reset, inverted once for each toggling block since then.
    file_window = Window.partitionBy("file_path").orderBy(*_BLOCK_KEY)
    open_from_code = col("open_from_code")
    open_from_string = col("open_from_string")
    flips = col("flips")
    reset_state = when(
        open_from_code == open_from_string, open_from_code.cast("int") + flips
    )
    starts_in_string = lag("ends_in_string", default=False).over(file_window)
    return (
        summaries_df.withColumn(
            "flips", count_if(open_from_code & ~open_from_string).over(file_window)
        )
        .withColumn(
            "ends_in_string",
            (coalesce(last(reset_state, True).over(file_window), lit(0)) + flips) % 2
            == 1,
        )
        .withColumn(
            "cut",
            when(starts_in_string, col("cut_from_string")).otherwise(
                col("cut_from_code")
            ),
        )
        .select(
            "file_path",
            *_BLOCK_KEY,
            "cut",
            count_if(col("cut") > 0).over(file_window).alias("piece_no"),
        )
    )


def _concat_ordered(text: Column, *sort_columns: str) -> Column:
    """Build an aggregate expression that concatenates a group's `text` values, ordered by `sort_columns`."""
    return array_join(
        sort_array(collect_list(struct(*sort_columns, text.alias("text"))))["text"], ""
    )
