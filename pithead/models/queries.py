"""Queries that run the models on a folder of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pithead.models.forecast import forecast_production
from pithead.models.maintenance import score_maintenance_risk
from pithead.models.rain_effect import fit_company_rain_effect, fit_mine_weather_models
from pithead.models.smoothing import smooth_production
from pithead.models.usage_profiles import cluster_usage_profiles
from pithead.plans.daily import valid_readings
from pithead.sources.tables import read_table, read_tables

# Train/test split: supervised models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = datetime.date(2025, 4, 1)


def production_trend_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the smoothed level and trend of each mine's daily production."""
    return smooth_production(read_table(spark, folder, "production_logs"))


def robust_rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the company-wide production loss per millimetre of rain."""
    return fit_company_rain_effect(
        *read_tables(spark, folder, "production_logs", "weather_daily")
    )


def weather_regression_per_mine(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each mine's daily production on rainfall and temperature."""
    return fit_mine_weather_models(
        *read_tables(spark, folder, "production_logs", "weather_daily")
    )


def production_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual tons for mine-days on or after the cutoff, and log the mean absolute errors."""
    logs, weather = read_tables(spark, folder, "production_logs", "weather_daily")
    return forecast_production(logs, weather, TRAINING_CUTOFF).predictions


def maintenance_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-day maintenance risk for machine-days on or after the cutoff, and log the ROC AUC."""
    readings = valid_readings(read_table(spark, folder, "equipment_sensors"))
    return score_maintenance_risk(readings, TRAINING_CUTOFF).scores


def machine_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster machines into five usage profiles by utilization and fuel consumption."""
    return cluster_usage_profiles(
        valid_readings(read_table(spark, folder, "equipment_sensors"))
    )
