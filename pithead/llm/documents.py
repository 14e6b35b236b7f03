"""The input schema and document identity rules shared by all operators.

A corpus has an integer `doc_id` and a string `text`, both nullable. Rows with the same values in both columns are
one document: they count once in corpus statistics and get the same result. Rows that share only an ID are different
documents. Other columns never affect a result, and are overwritten if they have the name of an output column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a compact document key. It is never null, so joins on it keep rows with a null `doc_id`."""
    # Match the stored type exactly, so joins need no cast and their partitioning can be reused.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `results` onto `docs` by document key. `results` must have at most one row per `document`."""
    key_col = unique_column_name(docs, "_document")
    result_cols = [column for column in results.columns if column != "document"]
    keyed = docs.withColumn(key_col, document_key() if key is None else key).drop(
        *result_cols
    )
    return keyed.join(
        results.withColumnRenamed("document", key_col), key_col, "left"
    ).drop(key_col)


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, key: Column | None = None
) -> DataFrame:
    """Anti join `docs` against the `document` keys in `excluded`, leaving the remaining rows unchanged."""
    key_col = unique_column_name(docs, "_document")
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    return keyed.join(
        excluded.select(col("document").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)
