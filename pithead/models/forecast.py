"""Forecast each mine's daily production from historical, calendar and weather features."""

import datetime
import logging
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lag, lit, log1p, zeroifnull

from pithead.functions.measures import safe_divide
from pithead.functions.statistics import clamp, linear_score
from pithead.models.rain_effect import with_recent_rain
from pithead.plans.daily import mine_days
from pithead.schemas import MINE_KEY
from pithead.storage import materialize

LEVEL_DAYS = 56
RECENT_DAYS = (1, 4, 14)
LABEL_RANGE = (0.3, 1.7)
MAX_RAIN_MM = 100.0

logger = logging.getLogger(__name__)


class Forecast(NamedTuple):
    """Predictions with their mean absolute error (MAE) and the MAE of a naive previous-day baseline."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def forecast_production(
    logs: DataFrame, weather: DataFrame, cutoff: datetime.date
) -> Forecast:
    """Train on mine-days before `cutoff` and predict each remaining mine-day that has prior history.

    A single linear model for all mines predicts production as a ratio to the mine's level (its trailing mean).
    Features use only earlier logs, and labels are clamped to limit the effect of data entry errors and stoppages.
    If the training set is empty, the prediction falls back to the level.
    """
    examples = materialize(
        _build_examples(mine_days(logs), weather), "forecast-examples"
    )
    actual = col("actual_tons")
    level = col("level")
    train_df = examples.filter((col("date") < cutoff) & (level > 0)).select(
        array_to_vector(col("features")).alias("features"),
        clamp(actual / level, *LABEL_RANGE).alias("label"),
    )
    if train_df.isEmpty():
        logger.warning(
            "No mine has a day to learn from before %s; predicting each mine's recent level.",
            cutoff,
        )
        ratio = lit(1.0)
    else:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        ratio = linear_score(col("features"), model.coefficients, model.intercept)
    predictions = examples.filter(col("date") >= cutoff).select(
        *MINE_KEY,
        "date",
        actual,
        "previous_tons",
        (level * greatest(ratio, lit(0.0))).alias("predicted_tons"),
    )
    absolute_errors = [
        F.abs(actual - col(name)) for name in ("predicted_tons", "previous_tons")
    ]
    mean_errors = predictions.agg(*map(avg, absolute_errors)).first()
    logger.info(
        "Mean absolute error in tons: %s for the forecast, %s for the previous day.",
        *mean_errors,
    )
    return Forecast(predictions, *mean_errors)


def _build_examples(daily_production: DataFrame, weather: DataFrame) -> DataFrame:
    mine_window = Window.partitionBy(*MINE_KEY).orderBy("date")
    tons = col("tons").cast("double")

    def trailing_mean(days: int) -> Column:
        return avg(tons).over(mine_window.rowsBetween(-days, -1))

    history = daily_production.select(
        *MINE_KEY,
        "date",
        tons.alias("actual_tons"),
        lag(tons).over(mine_window).alias("previous_tons"),
        trailing_mean(LEVEL_DAYS).alias("level"),
        *[trailing_mean(days).alias(f"mean_of_{days}") for days in RECENT_DAYS],
    ).filter(col("previous_tons").isNotNull())
    rain, rain_before = (
        clamp(zeroifnull(name), 0.0, MAX_RAIN_MM) for name in ("rain", "rain_before")
    )
    features = [
        *[
            clamp(
                zeroifnull(safe_divide(col(f"mean_of_{days}"), col("level"))), 0.0, 2.0
            )
            for days in RECENT_DAYS
        ],
        *[F.weekday("date") == weekday for weekday in range(1, 7)],
        rain,
        log1p(rain),
        rain_before,
        col("rain").isNull(),
    ]
    feature_array = array(*[feature.cast("double") for feature in features])
    return with_recent_rain(history, weather).select(
        *MINE_KEY,
        "date",
        "actual_tons",
        "previous_tons",
        "level",
        feature_array.alias("features"),
    )
