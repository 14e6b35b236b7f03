"""Exact medians for groups too large to fit in a single task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, percentile_approx

from pithead.functions.statistics import clamp
from pithead.operators.joins import salted_join

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute the `median` and `value_count` of the non-null values for each key. Keys must not be null.

    The built-in median buffers all distinct values of a group in one task. To avoid that, a mergeable quantile
    sketch first finds tight bounds around the median. Clamping values to those bounds preserves the median
    and leaves only a few distinct values for the exact aggregation.
    """
    non_null_df = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    margin = 2 / accuracy
    median_bounds = non_null_df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    histogram = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    clamped = clamp(col(value_col), col("_bracket")[0], col("_bracket")[1])
    return (
        salted_join(histogram, median_bounds.hint("merge"), keys)
        .groupBy(*keys)
        .agg(
            percentile(clamped, 0.5, col("_copies")).alias("median"),
            F.sum("_copies").alias("value_count"),
        )
    )
