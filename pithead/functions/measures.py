"""Business definitions shared by all metrics.

Tons and grades are summed as decimals and cast to double last, so their totals do not depend on partitioning.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from pithead.functions.clock import hours

# Machine statuses. Matching is exact, so "Active" and "active " match none of these.
ACTIVE = "active"
IDLE = "idle"
MAINTENANCE = "maintenance"

# Clock skew tolerance: how far a reading's event time may lag or lead its arrival time.
MAX_DELAY_DAYS = 365
MAX_LEAD_HOURS = 1


@dataclass(frozen=True)
class MetricRules:
    """Metric parameters: the status counted as active, the rainy-day threshold in mm, and the baseline window size."""

    active_status: str = ACTIVE
    rain_threshold_mm: float = 0.0
    baseline_rows: int = 3

    def __post_init__(self) -> None:
        if self.baseline_rows < 2:
            raise ValueError(
                "A baseline needs at least two rows: the day itself and one before it"
            )


DEFAULT_RULES = MetricRules()


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return safe_divide(part, total) * 100


def clamped_tons() -> Column:
    """Return `tons_extracted` with negative values clamped to 0. Nulls are preserved."""
    tons = col("tons_extracted")
    return when(tons < 0, lit(Decimal(0))).otherwise(tons)


def total_tons(condition: Column | None = None) -> Column:
    """Aggregate: sum the clamped tons as an exact decimal, defaulting to 0."""
    return coalesce(F.sum(_mask_unless(clamped_tons(), condition)), lit(Decimal(0)))


def mean_grade(condition: Column | None = None) -> Column:
    """Aggregate: compute the unweighted mean of the non-null quality grades."""
    return exact_mean(_mask_unless(col("quality_grade"), condition))


def exact_mean(decimal_col: Column) -> Column:
    """Aggregate: average a decimal column at double precision; `avg` would add only four digits of scale."""
    return safe_divide(F.sum(decimal_col), count(decimal_col))


def has_status(status: str) -> Column:
    """Check whether a reading has exactly this status. Null-safe: a null status returns false."""
    return col("status").eqNullSafe(status)


def utilization(rules: MetricRules = DEFAULT_RULES) -> Column:
    """Aggregate: compute the percentage of all readings that are active."""
    return percent(count_if(has_status(rules.active_status)), count("*"))


def total_fuel(condition: Column | None = None) -> Column:
    """Aggregate: sum fuel consumption, including negative values, defaulting to 0."""
    return coalesce(F.sum(_mask_unless(col("fuel_consumption"), condition)), lit(0.0))


def arrival_delay_days() -> Column:
    """Return the number of calendar days from a parsed reading's event date to its arrival date."""
    return datediff(col("received_at").cast("date"), "date")


def classify_clock_skew(
    max_delay_days: int = MAX_DELAY_DAYS, max_lead_hours: int = MAX_LEAD_HOURS
) -> Column:
    """Return 'behind' or 'ahead' if a parsed reading's event time is too far from its arrival time, otherwise null."""
    delay = col("received_at") - col("reading_time")
    return when(delay > hours(24 * max_delay_days), "behind").when(
        -delay > hours(max_lead_hours), "ahead"
    )


def is_rainy(rainfall_mm: Column, rules: MetricRules = DEFAULT_RULES) -> Column:
    """Check whether rainfall exceeds the rainy-day threshold. Null rainfall returns null."""
    return rainfall_mm > rules.rain_threshold_mm


def weather_impact(baseline_tons: Column, rules: MetricRules = DEFAULT_RULES) -> Column:
    """Return `tons` minus the baseline, rounded to six decimals, if `rainfall_mm` exceeds the threshold, else 0."""
    deviation = F.round(col("tons").cast("double") - baseline_tons, 6)
    return when(is_rainy(col("rainfall_mm"), rules), deviation).otherwise(0.0)


def _mask_unless(value: Column, condition: Column | None) -> Column:
    return value if condition is None else when(condition, value)
