"""Reports relating production to rainfall. Unlike the metrics, they never treat missing weather as dry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from pithead.functions.measures import exact_mean, is_rainy, safe_divide, total_tons
from pithead.functions.statistics import correlation
from pithead.plans.daily import known_weather, mine_days, with_weather
from pithead.schemas import MINE_KEY, SITE_DAY_KEY

MIN_PAIRS = 3


def compare_rainy_and_dry_days(logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Count each mine's rainy, dry and unknown-weather days, and compare its mean tons on rainy and dry days."""
    rainy = is_rainy(col("precipitation_sum"))
    rainy_mean, dry_mean = (
        exact_mean(when(condition, col("tons"))) for condition in (rainy, ~rainy)
    )
    return (
        with_weather(mine_days(logs), weather)
        .groupBy(*MINE_KEY)
        .agg(
            count_if(rainy).alias("rainy_days"),
            count_if(~rainy).alias("dry_days"),
            count_if(rainy.isNull()).alias("unknown_days"),
            rainy_mean.alias("rainy_mean_tons"),
            dry_mean.alias("dry_mean_tons"),
            safe_divide(rainy_mean, dry_mean).alias("rainy_to_dry"),
        )
    )


def lagged_correlations(
    logs: DataFrame, weather: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Correlate each site's daily tons with rainfall at each lag from 0 to `max_lag_days`."""
    site_days = logs.groupBy(*SITE_DAY_KEY).agg(
        total_tons().cast("double").alias("tons")
    )
    lagged = site_days.withColumn(
        "lag_days", explode(sequence(lit(0), lit(max_lag_days)))
    )
    rain = col("precipitation_sum")
    return (
        lagged.withColumn("date", date_sub("date", col("lag_days")))
        .join(known_weather(weather), SITE_DAY_KEY, "left")
        .groupBy("site_id", "lag_days")
        .agg(
            count(rain).alias("pair_count"),
            when(count(rain) >= MIN_PAIRS, correlation(col("tons"), rain)).alias(
                "correlation"
            ),
        )
    )


def rain_spells(logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive rainy days, with the tons lost on logged days against its dry-day mean."""
    site_days = logs.groupBy(*SITE_DAY_KEY).agg(total_tons().alias("day_tons"))
    date_window = Window.partitionBy("site_id").orderBy("date")
    site_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rainy = is_rainy(col("precipitation_sum"))
    tons = col("day_tons").cast("double")
    return (
        known_weather(weather)
        .join(site_days, SITE_DAY_KEY, "left")
        .withColumn("dry_day_tons", avg(when(~rainy, tons)).over(site_window))
        .filter(rainy)
        .withColumn("spell", date_sub("date", row_number().over(date_window)))
        .groupBy("site_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("precipitation_sum").alias("rainfall_mm"),
            count(tons).alias("logged_days"),
            F.sum("day_tons").cast("double").alias("tons"),
            F.sum(col("dry_day_tons") - tons).alias("lost_tons"),
        )
        .drop("spell")
    )
