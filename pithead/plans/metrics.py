"""Production metrics at two grains.

`daily_metrics` has one row per mine and day and is preferred for downstream use. `detail_metrics` is the
denormalized layout that joins production to telemetry on site and date only, for consumers that expect it; its
row count is quadratic in both the number of mines and the number of machines at a site.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    concat,
    count,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    zeroifnull,
)

from pithead.functions.measures import (
    DEFAULT_RULES,
    MetricRules,
    safe_divide,
    weather_impact,
)
from pithead.functions.statistics import array_mean
from pithead.operators.joins import (
    tiled_join_with_counts,
    allocate_date_partitions,
    tiled_join,
)
from pithead.operators.sequences import with_lagged_values
from pithead.plans.daily import (
    aggregate_fleet_days,
    machine_days,
    mine_days,
    published_tons,
    valid_readings,
    with_rainfall,
)
from pithead.schemas import MINE_KEY, MINE_DAY_KEY, SITE_DAY_KEY
from pithead.storage import materialize


def metrics_from_raw(
    logs: DataFrame,
    sensors: DataFrame,
    weather: DataFrame,
    rules: MetricRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute `daily_metrics` directly from shift logs, raw sensor readings and daily weather."""
    return daily_metrics(
        mine_days(logs), machine_days(valid_readings(sensors), rules), weather, rules
    )


def daily_metrics(
    mines: DataFrame,
    machines: DataFrame,
    weather: DataFrame,
    rules: MetricRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute `DAILY_METRICS_SCHEMA` rows from mine-day and machine-day aggregates.

    `fuel_efficiency` is total fleet fuel divided by one mine's tons, so it must not be summed across mines.
    `weather_impact` compares a rainy day's production with the mine's rolling mean over recent logged days.
    """
    return _select_metric_columns(
        with_fleet_and_rainfall(with_mine_baseline(mines, rules), machines, weather),
        rules,
    )


def metrics_from_conditions(
    daily_df: DataFrame, conditions: DataFrame, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `DAILY_METRICS_SCHEMA` rows from mine-days with `baseline_tons` and stored site conditions."""
    return _select_metric_columns(with_conditions(daily_df, conditions), rules)


def with_conditions(mines: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add the same columns as `with_fleet_and_rainfall`, using stored site conditions."""
    daily_df = mines.join(conditions, SITE_DAY_KEY, "left").fillna(0.0, ["rainfall_mm"])
    return daily_df.withColumn("fuel_efficiency", fuel_per_ton())


def with_fleet_and_rainfall(
    mines: DataFrame, machines: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add the site's fleet utilization, fuel per ton and rainfall to each mine-day."""
    mines_with_fleet = mines.join(
        aggregate_fleet_days(machines), SITE_DAY_KEY, "left"
    ).withColumn("fuel_efficiency", fuel_per_ton())
    return with_rainfall(mines_with_fleet, weather)


def same_day_columns() -> list[Column | str]:
    """Return the `SAME_DAY_METRICS_SCHEMA` columns to select from the result of `with_fleet_and_rainfall`."""
    measures = [
        "average_quality_grade",
        "equipment_utilization",
        "fuel_efficiency",
        "rainfall_mm",
    ]
    return [*MINE_DAY_KEY, published_tons(), *measures]


def with_mine_baseline(
    mines: DataFrame, rules: MetricRules = DEFAULT_RULES, also_by: Sequence[str] = ()
) -> DataFrame:
    """Add `baseline_tons`, the rolling mean over a mine's recent logged days. Expects one row per mine and date."""
    rolling_window = (
        Window.partitionBy(*MINE_KEY, *also_by)
        .orderBy("date")
        .rowsBetween(1 - rules.baseline_rows, 0)
    )
    return mines.withColumn(
        "baseline_tons",
        safe_divide(
            F.sum("tons").over(rolling_window), count("*").over(rolling_window)
        ),
    )


def fuel_per_ton() -> Column:
    """Return litres of fuel per ton (lower is better), or null if tons is not positive."""
    return safe_divide(col("fuel_total"), col("tons"))


def join_mine_and_machine_days(
    mines: DataFrame, machines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join mine-days to machine-days on site and date. A "left" join retains days without machines."""
    return tiled_join(
        materialize(mines, "mine-days"),
        materialize(machines, "machine-days"),
        SITE_DAY_KEY,
        how,
    )


def compute_fuel_ratios(mines: DataFrame, machines: DataFrame) -> DataFrame:
    """Divide each machine's fuel by each mine's tons, for site-days present in both inputs."""
    pairs = join_mine_and_machine_days(
        mines.select(*MINE_DAY_KEY, "tons"),
        machines.select(*SITE_DAY_KEY, "equipment_id", "fuel_total"),
    )
    return pairs.select(
        *SITE_DAY_KEY,
        "equipment_id",
        "mine_id",
        "fuel_total",
        col("tons").cast("double").alias("tons_total"),
        fuel_per_ton().alias("fuel_efficiency"),
    )


def detail_metrics(
    mines: DataFrame,
    machines: DataFrame,
    weather: DataFrame,
    rules: MetricRules = DEFAULT_RULES,
    in_date_ranges: bool = False,
) -> DataFrame:
    """Return `detail_rows` in `DETAIL_METRICS_SCHEMA`, including rainfall and weather impact."""
    detail_df = detail_rows(mines, machines, weather, rules, in_date_ranges)
    impact = when(
        col("opens_block"), weather_impact(col("baseline_tons"), rules)
    ).otherwise(0.0)
    output_columns = [
        "average_quality_grade",
        "equipment_id",
        "equipment_utilization",
        "fuel_efficiency",
        "rainfall_mm",
    ]
    return detail_df.select(
        *MINE_DAY_KEY, published_tons(), *output_columns, impact.alias("weather_impact")
    )


def detail_rows(
    mines: DataFrame,
    machines: DataFrame,
    weather: DataFrame,
    rules: MetricRules = DEFAULT_RULES,
    in_date_ranges: bool = False,
) -> DataFrame:
    """Cross join mine-machine pairs with fuel ratios within each site-day, and add `baseline_tons`.

    M mines and E machines produce M*M*E*E rows, or M rows if there are no machines. The baseline is a rolling mean
    over these rows, ordered by date, mine, machine, and the ratio's machine and mine.

    The large result is never sorted or shuffled. The rows of one mine-day form a block with identical tons, so only
    a block's leading rows can differ from their baseline. Those baselines are precomputed and looked up by
    row position within the block. With `in_date_ranges`, the inputs of the final join are partitioned so that
    each output partition covers a date range and holds roughly the same number of rows.
    """
    mines, machines = _with_daily_counts_and_indices(mines, machines)
    blocks = _with_opening_baselines(with_rainfall(mines, weather), rules)
    machine_no = col("machine_no")
    pair_count = col("mine_count") * col("machine_count")
    output_columns = [
        "average_quality_grade",
        "equipment_id",
        "equipment_utilization",
        "rainfall_mm",
    ]
    block_size = detail_rows_per_mine(col("mine_count"), col("machine_count"))

    pairs = tiled_join_with_counts(
        blocks, machines, SITE_DAY_KEY, "mine_count", "machine_count", "left"
    ).select(
        *MINE_DAY_KEY,
        col("tons").cast("double"),
        *output_columns,
        "opening_baselines",
        machine_no,
        pair_count.alias("pair_count"),
    )
    ratios = tiled_join_with_counts(
        mines, machines, SITE_DAY_KEY, "mine_count", "machine_count"
    ).select(
        *SITE_DAY_KEY,
        pair_count.alias("pair_count"),
        (machine_no * col("mine_count") + col("mine_no")).alias("ratio_no"),
        fuel_per_ton().alias("fuel_efficiency"),
    )
    date_partitions = (
        allocate_date_partitions(mines, "date", block_size) if in_date_ranges else None
    )
    position = zeroifnull(machine_no * col("pair_count") + col("ratio_no"))
    is_leading_row = position < rules.baseline_rows - 1
    baseline = when(
        is_leading_row, get("opening_baselines", position.cast("int"))
    ).otherwise(col("tons"))
    return tiled_join_with_counts(
        pairs,
        ratios,
        SITE_DAY_KEY,
        "pair_count",
        "pair_count",
        "left",
        placement=date_partitions,
    ).select(
        *MINE_DAY_KEY,
        "tons",
        *output_columns,
        "fuel_efficiency",
        is_leading_row.alias("opens_block"),
        baseline.alias("baseline_tons"),
    )


def detail_rows_per_mine(mine_count: Column, machine_count: Column) -> Column:
    """Return the number of detail rows per mine, given a site-day's mine and machine counts."""
    return greatest(mine_count * machine_count * machine_count, lit(1))


def _select_metric_columns(daily_df: DataFrame, rules: MetricRules) -> DataFrame:
    return daily_df.select(
        *same_day_columns(),
        weather_impact(col("baseline_tons"), rules).alias("weather_impact"),
    )


def _with_daily_counts_and_indices(
    mines: DataFrame, machines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `mine_count`, `machine_count` and a zero-based row index per site-day to both inputs."""
    mine_columns = ["mine_id", "tons", "average_quality_grade"]
    machine_columns = ["equipment_id", "equipment_utilization", "fuel_total"]
    ordered_window = Window.partitionBy(*SITE_DAY_KEY).orderBy(
        "mine_id", "equipment_id"
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    combined_df = (
        mines.select(*SITE_DAY_KEY, *mine_columns)
        .unionByName(
            machines.select(*SITE_DAY_KEY, *machine_columns), allowMissingColumns=True
        )
        .withColumns(
            {
                "mine_no": count("mine_id").over(preceding_window),
                "mine_count": count("mine_id").over(full_day_window),
                "machine_no": count("equipment_id").over(preceding_window),
                "machine_count": count("equipment_id").over(full_day_window),
            }
        )
    )
    combined_df = materialize(combined_df, "day-members")
    site_day_columns = [*SITE_DAY_KEY, "mine_count", "machine_count"]
    return (
        combined_df.filter(col("mine_id").isNotNull()).select(
            *site_day_columns, "mine_no", *mine_columns
        ),
        combined_df.filter(col("equipment_id").isNotNull()).select(
            *site_day_columns, "machine_no", *machine_columns
        ),
    )


def _with_opening_baselines(blocks: DataFrame, rules: MetricRules) -> DataFrame:
    """Add `opening_baselines`, the baselines of a block's leading rows, whose windows overlap earlier blocks."""
    lookback_rows = rules.baseline_rows - 1
    block_size = detail_rows_per_mine(col("mine_count"), col("machine_count"))
    trailing_tons = array_repeat(
        "tons", least(block_size, lit(lookback_rows)).cast("int")
    )
    preceding_tons = flatten(array_compact("preceding"))

    def compute_baseline(row_number: Column) -> Column:
        return array_mean(
            F.slice(
                concat(array_repeat("tons", row_number), preceding_tons),
                1,
                rules.baseline_rows,
            )
        )

    return (
        with_lagged_values(
            blocks, ["site_id"], col("date"), ["mine_id"], trailing_tons, lookback_rows
        )
        .withColumn(
            "opening_baselines",
            transform(sequence(lit(1), lit(lookback_rows)), compute_baseline),
        )
        .drop("preceding")
    )
