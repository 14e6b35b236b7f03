"""Record-level validation of shift logs and sensor readings."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, when
from pyspark.sql.types import StructType

from pithead.functions.measures import (
    MAX_DELAY_DAYS,
    MAX_LEAD_HOURS,
    classify_clock_skew,
    total_fuel,
)
from pithead.operators.joins import salted_join
from pithead.plans.corrections import with_known_mine
from pithead.plans.daily import normalize_readings
from pithead.schemas import MACHINE_KEY, MINE_DAY_KEY, SHIFT_KEY
from pithead.sinks.layouts import append_partitioned

# Allowed values for a valid shift log.
SHIFT_NAMES = ["Day", "Night"]
GRADE_RANGE = (Decimal("3.0"), Decimal("6.0"))

VALIDATED_READINGS_SCHEMA = (
    "site_id bigint, raw_timestamp string, reading_time timestamp_ntz, date date, equipment_id string, "
    "status string, fuel_consumption double, reject_reason string"
)


def find_log_issues(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Return one row per log and `problem`, including issues that the metrics handle silently."""
    duplicate_shifts = (
        logs.groupBy(*SHIFT_KEY)
        .agg(F.min("log_id").alias("first_log_id"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    tons = col("tons_extracted")
    grade = col("quality_grade")
    issue_conditions = {
        "negative_tons": tons < 0,
        "missing_tons": tons.isNull(),
        "missing_grade": grade.isNull(),
        "grade_out_of_range": ~grade.between(*GRADE_RANGE),
        "unknown_shift": ~col("shift").isin(SHIFT_NAMES),
        "unknown_mine": ~col("known_mine"),
        "repeated_shift": col("log_id") > col("first_log_id"),
    }
    issue = explode(
        array(*[when(condition, name) for name, condition in issue_conditions.items()])
    )
    return (
        salted_join(with_known_mine(logs, mines), duplicate_shifts, SHIFT_KEY, "left")
        .select("log_id", issue.alias("problem"), *MINE_DAY_KEY)
        .filter(col("problem").isNotNull())
    )


def find_clock_faults(
    readings: DataFrame,
    max_delay_days: int = MAX_DELAY_DAYS,
    max_lead_hours: int = MAX_LEAD_HOURS,
) -> DataFrame:
    """Find machines with clock skew: valid readings timestamped too far before or after their arrival time.

    Such readings pass every format check but are attributed to a date with no logs, so the metrics omit their fuel.
    """
    fault = classify_clock_skew(max_delay_days, max_lead_hours)
    return (
        readings.filter(fault.isNotNull())
        .groupBy(*MACHINE_KEY, fault.alias("clock"))
        .agg(
            count("*").alias("reading_count"),
            total_fuel().alias("fuel_total"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def validate_and_write_readings(sensors: DataFrame, folder: str) -> None:
    """Append typed readings to `<folder>/verdict=clean`, laid out by date, and the rest to `verdict=quarantine`.

    Both come from one pass and one commit, so every reading lands in exactly one of them.
    """
    reject_reason = when(isnull("reading_time"), "bad_timestamp").when(
        isnull("equipment_id"), "no_equipment"
    )
    validated = normalize_readings(sensors).select(
        "site_id",
        col("timestamp").alias("raw_timestamp"),
        "reading_time",
        "equipment_id",
        "status",
        "fuel_consumption",
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNull(), "clean").otherwise("quarantine").alias("verdict"),
        when(reject_reason.isNull(), col("date")).alias("date"),
    )
    append_partitioned(validated, folder, ["verdict", "date"])


def read_validated_readings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the clean and quarantined readings, both with `VALIDATED_READINGS_SCHEMA`."""
    readings = spark.read.schema(
        f"{VALIDATED_READINGS_SCHEMA}, verdict string"
    ).parquet(folder)
    columns = StructType.fromDDL(VALIDATED_READINGS_SCHEMA).names
    quarantined = readings.filter(col("verdict") == "quarantine").withColumn(
        "date", col("reading_time").cast("date")
    )
    return readings.filter(col("verdict") == "clean").select(
        *columns
    ), quarantined.select(*columns)
