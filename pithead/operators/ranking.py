"""Select the top-ranked rows per key. Lower-ranked rows are discarded map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in `order_by` order. Nulls sort first.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key in `order_by` order, with a 1-based row number in the column `place`."""
    ranked_df = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(place) <= n)
