"""Holt's linear smoothing of each mine's daily production."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from pithead.plans.daily import mine_days
from pithead.schemas import MINE_KEY

SMOOTHED_PRODUCTION_SCHEMA = "site_id bigint, mine_id bigint, date date, tons double, expected_tons double, smoothed double, trend double"


def smooth_production(
    logs: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Return each mine-day's `smoothed` level, `trend` and one-step-ahead forecast (`expected_tons`).

    The recurrence cannot be expressed as a window function, so it runs over sorted Arrow batches. Each step (one
    logged day) is vectorized across the mines in a batch, and only the last row's state carries to the next batch.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_level = last_trend = 0.0
        for batch in batches:
            tons = batch["tons"].to_numpy()
            steps = batch["step"].to_numpy()
            # Index i holds the state before row i, and index i + 1 holds the state after it.
            level = np.append(last_level, tons)
            trend = np.append(last_trend, np.zeros_like(tons))
            sorted_indices = np.argsort(steps)
            update_indices = sorted_indices[steps[sorted_indices] > 1]
            for idx in np.split(
                update_indices, np.flatnonzero(np.diff(steps[update_indices])) + 1
            ):
                level[idx + 1] = level_weight * tons[idx] + (1 - level_weight) * (
                    level[idx] + trend[idx]
                )
                trend[idx + 1] = (
                    trend_weight * (level[idx + 1] - level[idx])
                    + (1 - trend_weight) * trend[idx]
                )
            last_level, last_trend = level[-1], trend[-1]
            yield (
                batch.drop_columns("step")
                .append_column(
                    "expected_tons", pa.array(level[:-1] + trend[:-1], mask=steps == 1)
                )
                .append_column("smoothed", pa.array(level[1:]))
                .append_column("trend", pa.array(trend[1:]))
            )

    step = row_number().over(Window.partitionBy(*MINE_KEY).orderBy("date"))
    daily_production = mine_days(logs).select(
        *MINE_KEY, "date", col("tons").cast("double")
    )
    series = (
        daily_production.repartition(*MINE_KEY)
        .withColumn("step", step)
        .sortWithinPartitions(*MINE_KEY, "date")
    )
    return series.mapInArrow(smooth_batches, SMOOTHED_PRODUCTION_SCHEMA)
