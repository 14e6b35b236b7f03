"""Regression models for the effect of weather on production."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    date_add,
    lit,
    struct,
    var_pop,
    when,
)

from pithead.functions.measures import safe_divide
from pithead.functions.statistics import correlation, has_multiple_values
from pithead.models.huber import fit_huber
from pithead.operators.frames import cached
from pithead.plans.daily import daily_rainfall, mine_days, with_weather
from pithead.schemas import MINE_KEY, SITE_DAY_KEY

MIN_DAYS = 10
MAX_FEATURE_CORRELATION = 0.999
COLLINEARITY_THRESHOLD = 1 - 1e-12


def with_recent_rain(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add site rainfall for each row's date (`rain`) and the previous calendar day (`rain_before`), null if unknown."""
    rainfall = daily_rainfall(weather).withColumnRenamed("rainfall_mm", "rain")
    prev_rainfall = rainfall.select(
        "site_id", date_add("date", 1).alias("date"), col("rain").alias("rain_before")
    )
    return df.join(rainfall, SITE_DAY_KEY, "left").join(
        prev_rainfall, SITE_DAY_KEY, "left"
    )


def fit_company_rain_effect(
    logs: DataFrame, weather: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Estimate the effect per millimetre of same-day and previous-day rain, as a fraction of a mine's mean production.

    The Huber loss penalizes residuals above `threshold` linearly instead of quadratically, which limits the effect
    of data entry errors and stoppages. The coefficients are null if the regression is underdetermined.
    """
    mine_window = Window.partitionBy(*MINE_KEY)
    mean_tons = safe_divide(
        F.sum("tons").over(mine_window), count("*").over(mine_window)
    )
    normalized = mine_days(logs).withColumn(
        "share", safe_divide(col("tons"), mean_tons)
    )
    feature_cols = ["rain", "rain_before"]
    with cached(
        with_recent_rain(normalized, weather).select("share", *feature_cols).dropna()
    ) as train_df:
        day_count, abs_correlation = train_df.agg(
            count("*"), F.abs(correlation(*map(col, feature_cols)))
        ).first()
        is_solvable = (
            abs_correlation is not None and abs_correlation <= COLLINEARITY_THRESHOLD
        )
        coefficients = (
            fit_huber(train_df, feature_cols, "share", threshold).tolist()
            if is_solvable
            else [None] * 3
        )
    terms = [
        struct(lit(term).alias("term"), lit(value).cast("double").alias("coefficient"))
        for term, value in zip(["intercept", *feature_cols], coefficients, strict=True)
    ]
    coefficients_df = logs.sparkSession.tvf.inline(array(*terms))
    return coefficients_df.withColumn("day_count", lit(day_count).cast("bigint"))


def fit_mine_weather_models(logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily tons on rainfall and temperature per mine, solved from covariances.

    The estimates are null for mines with too few days or with collinear rainfall and temperature.
    """
    has_weather = (
        col("precipitation_sum").isNotNull() & col("temperature_2m_mean").isNotNull()
    )
    tons, rain, temp = (
        when(has_weather, col(name).cast("double"))
        for name in ("tons", "precipitation_sum", "temperature_2m_mean")
    )
    var_rain = var_pop(rain)
    var_temp = var_pop(temp)
    cov_rain_temp = covar_pop(rain, temp)
    cov_rain_tons = covar_pop(rain, tons)
    cov_temp_tons = covar_pop(temp, tons)
    is_solvable = (count(tons) >= MIN_DAYS) & (
        F.abs(correlation(rain, temp)) <= MAX_FEATURE_CORRELATION
    )
    determinant = when(is_solvable, var_rain * var_temp - cov_rain_temp * cov_rain_temp)
    rain_coef = safe_divide(
        var_temp * cov_rain_tons - cov_rain_temp * cov_temp_tons, determinant
    )
    temp_coef = safe_divide(
        var_rain * cov_temp_tons - cov_rain_temp * cov_rain_tons, determinant
    )
    r_squared = safe_divide(
        rain_coef * cov_rain_tons + temp_coef * cov_temp_tons, var_pop(tons)
    )
    return (
        with_weather(mine_days(logs), weather)
        .groupBy(*MINE_KEY)
        .agg(
            count(tons).alias("day_count"),
            (avg(tons) - rain_coef * avg(rain) - temp_coef * avg(temp)).alias(
                "intercept"
            ),
            rain_coef.alias("tons_per_mm"),
            temp_coef.alias("tons_per_degree"),
            when(has_multiple_values(tons), r_squared).alias("r_squared"),
        )
    )
