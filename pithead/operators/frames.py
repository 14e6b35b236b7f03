"""DataFrame helpers for columns, schemas and caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines a regular column's expression into every filter on it, which repeats any parsing.
    The optimizer cannot inline the output of a generator such as `explode`.
    """
    return rows.withColumn(name, explode(array(expr)))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`. Raise ValueError on extra or missing columns."""
    if sorted(rows.columns) != sorted(schema.names):
        extra = sorted(set(rows.columns) - set(schema.names))
        missing = sorted(set(schema.names) - set(rows.columns))
        raise ValueError(
            f"Columns do not match the table: extra {extra}, missing {missing}"
        )
    return rows.to(schema.toNullable())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))


def with_calendar_date(rows: DataFrame) -> DataFrame:
    """Cast the `date` column, if present, from string or timestamp to date."""
    return (
        rows.withColumn("date", col("date").cast("date"))
        if "date" in rows.columns
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
