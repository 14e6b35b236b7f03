"""Removal of boilerplate lines that many documents share, in built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    left,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from pithead.llm.documents import (
    document_key,
    text_or_empty,
    unique_column_name,
    join_document_results,
)
from pithead.llm.expressions import let
from pithead.llm.line_index import LineIndex
from pithead.llm.scratch import materialize_to_scratch
from pithead.operators.joins import skew_aware_join
from pithead.storage import create_scratch_folder


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = 4
) -> DataFrame:
    """Drop, from every document, all lines whose key occurs in at least `min_documents` documents.

    The corpus enters a new `LineIndex` in `batches`, whose number does not change the result. To add batches as
    they arrive, keep an index of your own and call `hash_lines`, `LineIndex.add` and `drop_lines`, which
    describe the keys and the result.
    """
    lines = materialize_to_scratch(hash_lines(docs, min_length), "lines")
    index = LineIndex(
        docs.sparkSession,
        create_scratch_folder(docs.sparkSession, "line-index"),
        min_documents,
    )
    for batch in range(batches):
        index.add(
            lines.filter(pmod(xxhash64("document"), lit(batches)) == batch),
            f"batch-{batch}",
        )
    return drop_lines(docs, lines, index.frequent_lines())


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """The `document`, `line_number` and 128-bit `line_hash` of each line whose key has `min_length` code points.

    Texts are split at line feeds. A key is the line without outer ASCII white space and with A-Z lower-cased.
    """
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(_split_lines()).alias("line_number", "line"))
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length(left("line", lit(min_length))) == min_length)
        .select(
            "document",
            "line_number",
            unhex(md5(_lower_ascii(col("line")))).alias("line_hash"),
        )
    )


def drop_lines(docs: DataFrame, lines: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Every row of `docs`, with the `lines` that have an `unwanted` hash cut out of its `text`.

    Adds or replaces `n_lines`, counted before the cut, and `n_dropped`. A null or empty text is one empty line and
    stays as it is; a text that loses all lines becomes empty. Repeated rows are all kept and cut alike.
    """
    dropped = unique_column_name(docs, "_dropped")
    hits = skew_aware_join(lines, unwanted, ["line_hash"], "left_semi")
    marked = join_document_results(
        docs, hits.groupBy("document").agg(collect_set("line_number").alias(dropped))
    )
    numbers = coalesce(col(dropped), array())

    def kept_text(all_lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(all_lines) - 1), numbers)
        return array_join(transform(kept, lambda number: get(all_lines, number)), "\n")

    return marked.withColumns(
        {
            "text": when(size(numbers) > 0, let(_split_lines(), kept_text)).otherwise(
                col("text")
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": size(numbers).cast("long"),
        }
    ).drop(dropped)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _lower_ascii(text: Column) -> Column:
    """`lower` is much faster than `translate`, but agrees with it only on ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)
