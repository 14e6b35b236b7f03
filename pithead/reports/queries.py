"""Entry points that run each report on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pithead.plans.daily import valid_readings
from pithead.reports import fleet, production, sketches, timelines, weather
from pithead.reports.nearest_rainfall import impute_rainfall_from_nearest_site
from pithead.reports.standstills import standstills
from pithead.sources.tables import read_table


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five shift logs of every site."""
    return production.preview_logs(_read_logs(spark, folder))


def production_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly production and quality at mine, site and company level, with a grand total."""
    return production.monthly_rollup(_read_logs(spark, folder))


def weekly_production_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mine's weekly production and week-over-week change."""
    return production.weekly_trend(_read_logs(spark, folder))


def top_mines_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most productive mines of each month."""
    return production.top_mines(
        _read_logs(spark, folder), read_table(spark, folder, "mines")
    )


def shift_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare day and night shifts per mine and month."""
    return production.compare_day_and_night_shifts(_read_logs(spark, folder))


def grade_tonnage_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's tons at or above each quality grade."""
    return production.grade_tonnage(_read_logs(spark, folder))


def production_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily production series per mine."""
    return production.gap_filled_daily_production(_read_logs(spark, folder))


def production_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a mine's production is an outlier relative to its median."""
    return production.find_outlier_days(_read_logs(spark, folder))


def production_by_mine_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate production by location and operational status."""
    return production.summarize_by_mine_status(
        _read_logs(spark, folder), read_table(spark, folder, "mines")
    )


def rain_vs_dry_production(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each mine's mean production on rainy and dry days."""
    return weather.compare_rainy_and_dry_days(
        _read_logs(spark, folder), _weather(spark, folder)
    )


def rain_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each site's production with rainfall at lags of zero to three days."""
    return weather.lagged_correlations(
        _read_logs(spark, folder), _weather(spark, folder)
    )


def rain_spell_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tons a site lost during each run of consecutive rainy days."""
    return weather.rain_spells(_read_logs(spark, folder), _weather(spark, folder))


def nearest_site_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing rainfall from the nearest site with data, for production days that otherwise default to dry."""
    return impute_rainfall_from_nearest_site(
        _read_logs(spark, folder),
        _weather(spark, folder),
        read_table(spark, folder, "sites"),
    )


def fleet_fuel_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate the fleet's daily fuel to mines for cost accounting."""
    return fleet.allocated_fuel(
        _read_logs(spark, folder), _read_valid_readings(spark, folder)
    )


def site_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize monthly tons, fuel per ton, utilization and rain for each site."""
    return fleet.site_scorecard(
        _read_logs(spark, folder),
        _read_valid_readings(spark, folder),
        _weather(spark, folder),
    )


def idle_fuel_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top twenty machines by idle fuel consumption."""
    return fleet.top_machines_by_idle_fuel(_read_valid_readings(spark, folder))


def fuel_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose fuel consumption is an outlier relative to the machine's baseline while active."""
    return fleet.find_fuel_anomalies(_read_valid_readings(spark, folder))


def impute_missing_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fuel omitted from daily totals, which treat missing values as zero."""
    return fleet.estimated_fuel(_read_valid_readings(spark, folder))


def time_weighted_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each machine's daily utilization, weighted by duration rather than reading count."""
    return timelines.compute_time_weighted_utilization(_read_sensors(spark, folder))


def downtime_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's contiguous maintenance intervals."""
    return timelines.maintenance_episodes(_read_sensors(spark, folder))


def fleet_standstills(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals in which none of a site's reporting machines was active."""
    return standstills(_read_sensors(spark, folder))


def machine_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each machine's mean time between stops, mean time to repair and availability."""
    return timelines.compute_reliability(_read_sensors(spark, folder))


def machine_site_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's site history as date ranges, including machines that never moved."""
    return timelines.site_stays(_read_sensors(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each site's machine transitions between active, idle and maintenance."""
    return timelines.summarize_status_transitions(_read_sensors(spark, folder))


def sensor_hourly_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each machine's status onto an hourly grid."""
    return timelines.hourly_status(_read_sensors(spark, folder))


def approx_fuel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of fuel consumption while active, per site and month."""
    return sketches.fuel_quantiles(_read_valid_readings(spark, folder))


def approx_active_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active machines per day, per month and overall."""
    return sketches.active_machine_counts(_read_valid_readings(spark, folder))


def approx_chatty_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Find the machines estimated to send more than 1% of all readings."""
    return sketches.find_heavy_hitter_machines(_read_sensors(spark, folder))


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "production_logs")


def _read_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "equipment_sensors")


def _read_valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return valid_readings(_read_sensors(spark, folder))


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")
