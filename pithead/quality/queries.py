"""Data quality audits over a folder of input tables. Quarantined data is written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from pithead.plans.daily import valid_readings
from pithead.quality import coverage, files, records, revisions
from pithead.sources.sql_dump import parse_accepted_dump_rows
from pithead.sources.tables import read_table, read_tables
from pithead.storage import create_scratch_folder


def dump_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dump's validation outcome, its coverage and the earlier file it duplicates, if any."""
    return files.audit_dumps(
        read_table(spark, folder, "dump_files"),
        create_scratch_folder(spark, "rejected-dumps"),
    )


def sensor_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each sensor file for required columns and count the records that the metrics would exclude."""
    return files.audit_sensor_files(read_table(spark, folder, "sensor_files"))


def sensor_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column names and inferred types found across the sensor files."""
    return files.infer_sensor_column_types(read_table(spark, folder, "sensor_files"))


def weather_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each weather response's validation outcome, so that an outage is not mistaken for dry weather."""
    return files.audit_weather_responses(read_table(spark, folder, "weather_responses"))


def clean_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and write the readings, then return the clean rows and the quarantined rows with their reject reason."""
    output_path = create_scratch_folder(spark, "readings")
    records.validate_and_write_readings(
        read_table(spark, folder, "equipment_sensors"), output_path
    )
    clean, quarantined = records.read_validated_readings(spark, output_path)
    return clean.union(quarantined)


def flag_production_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shift log and failed data quality check."""
    return records.find_log_issues(
        *read_tables(spark, folder, "production_logs", "mines")
    )


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report log, reading and weather coverage per site and day."""
    logs, sensors, weather = read_tables(
        spark, folder, "production_logs", "equipment_sensors", "weather_daily"
    )
    return coverage.compute_daily_coverage(logs, valid_readings(sensors), weather)


def weather_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges that need a rainfall backfill for each site."""
    return coverage.find_missing_rainfall_ranges(
        *read_tables(spark, folder, "production_logs", "weather_daily")
    )


def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the site-days with readings that arrived after the next day's run."""
    return coverage.find_days_with_late_readings(
        valid_readings(read_table(spark, folder, "equipment_sensors"))
    )


def clock_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the machines whose clock was reset or runs ahead, and the fuel attributed to the wrong dates."""
    return records.find_clock_faults(
        valid_readings(read_table(spark, folder, "equipment_sensors"))
    )


def dump_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored shifts that merging the incoming dumps would change."""
    logs, dumps = read_tables(spark, folder, "production_logs", "dump_files")
    return revisions.find_restated_shifts(logs, parse_accepted_dump_rows(dumps))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the tons that the valid corrections would remove from and add to each mine-day."""
    return revisions.compute_correction_impact(
        *read_tables(spark, folder, "production_logs", "log_changes", "mines")
    )
