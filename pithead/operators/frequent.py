"""Find frequent values (heavy hitters) in a single pass, without shuffling the input rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return every value whose relative frequency exceeds `support`, and none below half of it. Nulls are ignored.

    The result has at most 2 / `support` rows, each with the value's count `estimate` and the exact non-null `total`.
    A frequent-items sketch of k items has an error below 3 / k of the rows. It is sized to keep that error below
    `support` / 8, and the filter threshold is midway between the two bounds. Sketches are merged in two stages
    so that no task has to merge one from every input partition.
    """
    sketch_size = math.ceil(24 / support)
    max_results = math.ceil(2 / support)
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {max_results})"
    )
    return (
        df.select(col(column).alias("value"))
        .filter(col("value").isNotNull())
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so empty input returns no rows; a global aggregation over zero sketches would fail.
        .groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total"))
        .select(inline("frequent").alias(column, "estimate"), "total")
        .filter(col("estimate") > 0.75 * support * col("total"))
    )
