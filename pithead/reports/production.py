"""Production and quality reports from the shift logs.

Tons are always clamped: negative and null values count as 0. Every window runs over aggregates with at most
one row per date or grade, so its size does not depend on how many logs a mine has.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    grouping_id,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    trunc,
    when,
)

from pithead.functions.clock import month_start, week_start
from pithead.functions.measures import (
    clamped_tons,
    mean_grade,
    percent,
    safe_divide,
    total_tons,
)
from pithead.functions.parsing import normalized_label
from pithead.operators.ranking import top_n_per_key
from pithead.plans.daily import mine_days
from pithead.schemas import MINE_KEY


def preview_logs(logs: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` raw logs per site in `log_id` order, numbered by `row_no`."""
    return top_n_per_key(logs, ["site_id"], ["log_id"], count, place="row_no")


def monthly_rollup(logs: DataFrame) -> DataFrame:
    """Roll up monthly tons and grades at mine, site and company level, with a grand total."""
    grade = col("quality_grade")
    partial_aggs = {
        "log_count": F.count("*"),
        "tons": total_tons(),
        "grade_sum": F.sum(grade),
        "grade_count": F.count(grade),
        "grade_tons": F.sum(grade * clamped_tons()),
        "graded_tons": total_tons(grade.isNotNull()),
    }
    mine_months = logs.groupBy(month_start(), *MINE_KEY).agg(
        *[expr.alias(name) for name, expr in partial_aggs.items()]
    )
    grain = lit(["mine", "site", "month", "all"])[bit_count(grouping_id())]
    return (
        mine_months.rollup("month_start", *MINE_KEY)
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in partial_aggs])
        .select(
            "grain",
            "month_start",
            *MINE_KEY,
            "log_count",
            col("tons").cast("double"),
            safe_divide(col("grade_sum"), col("grade_count")).alias("average_grade"),
            safe_divide(col("grade_tons"), col("graded_tons")).alias("weighted_grade"),
        )
    )


def weekly_trend(logs: DataFrame) -> DataFrame:
    """Compute each mine's weekly tons and the percentage change from the previous calendar week."""
    # A weekday bitmask counts distinct dates without the extra shuffle of a distinct count.
    logged_days = bit_count(bit_or(F.expr("shiftleft(1, weekday(date))")))
    weeks = logs.groupBy(*MINE_KEY, week_start()).agg(
        logged_days.alias("logged_days"), total_tons().alias("tons")
    )
    mine_window = Window.partitionBy(*MINE_KEY).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(mine_window)) == 7
    tons = col("tons")
    previous_tons = col("previous_tons")
    return weeks.withColumn(
        "previous_tons", when(is_consecutive, lag(tons).over(mine_window))
    ).withColumns(
        {
            "tons": tons.cast("double"),
            "previous_tons": previous_tons.cast("double"),
            "change_pct": percent(tons - previous_tons, previous_tons),
        }
    )


def top_mines(logs: DataFrame, mines: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top `count` mines by tons, with their names and share of total production."""
    mine_months = logs.groupBy(month_start(), *MINE_KEY).agg(total_tons().alias("tons"))
    monthly_totals = mine_months.groupBy("month_start").agg(
        F.sum("tons").alias("all_tons")
    )
    return (
        top_n_per_key(mine_months, ["month_start"], [desc("tons"), *MINE_KEY], count)
        .join(monthly_totals, "month_start")
        .join(mines.select("mine_id", "mine_name"), "mine_id", "left")
        .select(
            "month_start",
            "place",
            *MINE_KEY,
            "mine_name",
            col("tons").cast("double"),
            percent(col("tons"), col("all_tons")).alias("share_pct"),
        )
    )


def compare_day_and_night_shifts(logs: DataFrame) -> DataFrame:
    """Compare the tons and grades of day and night shifts per mine and month."""
    is_day = col("kind") == "day"
    is_night = col("kind") == "night"
    night_mean, day_mean = (
        safe_divide(total_tons(in_shift), count_if(in_shift))
        for in_shift in (is_night, is_day)
    )
    return (
        logs.withColumn("kind", normalized_label(col("shift")))
        .groupBy(*MINE_KEY, month_start())
        .agg(
            total_tons(is_day).cast("double").alias("day_tons"),
            total_tons(is_night).cast("double").alias("night_tons"),
            total_tons(~is_day & ~is_night).cast("double").alias("other_tons"),
            mean_grade(is_day).alias("day_grade"),
            mean_grade(is_night).alias("night_grade"),
            safe_divide(night_mean, day_mean).alias("night_to_day"),
        )
    )


def grade_tonnage(logs: DataFrame) -> DataFrame:
    """Compute each site's tons at or above each cut-off grade, and their tonnage-weighted mean grade."""
    tons_by_grade = (
        logs.filter(col("quality_grade").isNotNull())
        .groupBy("site_id", "quality_grade")
        .agg(total_tons().alias("grade_tons"))
    )
    cutoff_window = Window.partitionBy("site_id").orderBy(desc("quality_grade"))
    site_window = cutoff_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_tons = F.sum("grade_tons").over(cutoff_window)
    return tons_by_grade.select(
        "site_id",
        "quality_grade",
        col("grade_tons").cast("double").alias("tons"),
        cumulative_tons.cast("double").alias("tons_at_or_above"),
        percent(cumulative_tons, F.sum("grade_tons").over(site_window)).alias(
            "share_pct"
        ),
        safe_divide(
            F.sum(col("grade_tons") * col("quality_grade")).over(cutoff_window),
            cumulative_tons,
        ).alias("blend_grade"),
    )


def gap_filled_daily_production(logs: DataFrame) -> DataFrame:
    """Build a zero-filled daily series per mine, with month-to-date tons and a seven-day rolling mean."""
    mine_window = Window.partitionBy(*MINE_KEY).orderBy("date")
    fill_dates = sequence(
        "date", coalesce(date_sub(lead("date").over(mine_window), 1), "date")
    )
    is_logged = col("days_since_log") == 0
    daily_series = (
        mine_days(logs)
        .select(*MINE_KEY, "tons", fill_dates.alias("dates"))
        .select(*MINE_KEY, "tons", posexplode("dates").alias("days_since_log", "date"))
        .withColumn("day_tons", when(is_logged, col("tons")).otherwise(lit(Decimal(0))))
    )
    month_window = Window.partitionBy(*MINE_KEY, trunc("date", "month")).orderBy("date")
    rolling_window = mine_window.rowsBetween(-6, 0)
    return daily_series.select(
        *MINE_KEY,
        "date",
        is_logged.alias("logged"),
        col("day_tons").cast("double").alias("tons"),
        "days_since_log",
        F.sum("day_tons").over(month_window).cast("double").alias("month_to_date_tons"),
        safe_divide(
            F.sum("day_tons").over(rolling_window), F.count("*").over(rolling_window)
        ).alias("mean_tons_7d"),
    )


def find_outlier_days(logs: DataFrame, threshold: int = 5) -> DataFrame:
    """Return mine-days more than `threshold` median absolute deviations (MAD) from the mine's median tons.

    Medians are computed in hundredths of a ton, where doubles are exact, so floating-point error cannot
    flag a day that is exactly on the threshold.
    """
    mine_window = Window.partitionBy(*MINE_KEY)
    scaled_tons = (col("tons") * 100).cast("double")
    median = col("median")
    mad = col("deviation")
    abs_deviation = F.abs(scaled_tons - median)
    return (
        mine_days(logs)
        .withColumn("median", F.median(scaled_tons).over(mine_window))
        .withColumn("deviation", F.median(abs_deviation).over(mine_window))
        .filter((mad > 0) & (abs_deviation > threshold * mad))
        .select(
            *MINE_KEY,
            "date",
            col("tons").cast("double"),
            (median / 100).alias("median_tons"),
            (mad / 100).alias("mad_tons"),
            when(scaled_tons > median, "high").otherwise("low").alias("direction"),
        )
    )


def summarize_by_mine_status(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Aggregate production by location and operational status. Both are null for logs with no matching mine."""
    mine_totals = logs.groupBy("mine_id").agg(
        total_tons().alias("tons"), F.max("date").alias("last_log_date")
    )
    return (
        mines.join(mine_totals, "mine_id", "full")
        .groupBy(
            "location",
            normalized_label(col("operational_status")).alias("operational_status"),
        )
        .agg(
            F.count("*").alias("mine_count"),
            count_if(col("last_log_date").isNull()).alias("silent_mines"),
            coalesce(F.sum("tons").cast("double"), lit(0.0)).alias("tons"),
            F.max("last_log_date").alias("last_log_date"),
        )
    )
