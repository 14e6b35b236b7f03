"""Machine status timelines built from the raw sensor table.

Valid readings are deduplicated to one observation per machine and timestamp. No report sorts a machine's full
history in one task: it is partitioned into time blocks, which are combined only at their boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from pithead.functions.clock import (
    ceil_hour,
    floor_time,
    hours,
    hours_between,
    interval_to_hours,
    interval_to_seconds,
    week_start,
)
from pithead.functions.measures import (
    ACTIVE,
    IDLE,
    MAINTENANCE,
    classify_clock_skew,
    has_status,
    percent,
    safe_divide,
)
from pithead.operators.frequent import find_frequent_values
from pithead.operators.medians import exact_median
from pithead.operators.sequences import find_state_runs, with_lagged_values
from pithead.plans.daily import valid_readings
from pithead.schemas import MACHINE_KEY
from pithead.storage import materialize

# Maximum time to forward-fill a status when no later reading arrives.
FORWARD_FILL_HOURS = 8

# When readings with the same timestamp conflict, the later status in this list takes precedence.
STATUS_PRECEDENCE = [IDLE, ACTIVE, MAINTENANCE]

# A machine is a hot key if its readings reach both HOT_KEY_SHARE of the total and BUSY_READINGS. Beyond
# FLOOD_READINGS, even an hourly block is too large for one task.
HOT_KEY_SHARE = 0.002
BUSY_READINGS = 20_000
FLOOD_READINGS = 100_000_000

# Size tasks by row count: readings compress so well that sizing by shuffle bytes gives each far more rows to sort.
READINGS_PER_TASK = 1_000_000


def compute_time_weighted_utilization(
    sensors: DataFrame, fill_hours: int = FORWARD_FILL_HOURS
) -> DataFrame:
    """Compute each machine's covered and active seconds per day, forward-filling for at most `fill_hours`.

    A block never spans days, so only the interval of its last observation has to be split at midnight.
    """
    last_time = col("last_time")
    day_offset = col("day")
    midnight = col("date").cast("timestamp_ntz")
    max_day_offset = datediff(
        col("last_held_until").cast("date"), last_time.cast("date")
    )
    last_duration = least("last_held_until", midnight + hours(24)) - greatest(
        last_time, midnight
    )

    def total_seconds(duration_col: str, trailing_duration: Column) -> Column:
        durations = (when(day_offset == 0, col(duration_col)), trailing_duration)
        return sum(
            zeroifnull(interval_to_seconds(F.sum(duration))) for duration in durations
        ).cast("double")

    return (
        _durations_by_block(
            _build_observations(sensors, has_status(ACTIVE)), fill_hours
        )
        .withColumn("day", explode(sequence(lit(0), max_day_offset)))
        .withColumn("date", date_add(last_time.cast("date"), day_offset))
        .groupBy(*MACHINE_KEY, "date")
        .agg(
            total_seconds("covered", last_duration).alias("covered_seconds"),
            total_seconds("in_state", when(col("ends_in_state"), last_duration)).alias(
                "active_seconds"
            ),
        )
        .filter(col("covered_seconds") > 0)
        .withColumn(
            "utilization", percent(col("active_seconds"), col("covered_seconds"))
        )
    )


def maintenance_episodes(sensors: DataFrame) -> DataFrame:
    """Return each machine's contiguous maintenance intervals. An ongoing episode has a null `end_time`."""
    episodes = _runs(sensors, has_status(MAINTENANCE)).filter("state")
    return episodes.select(
        *MACHINE_KEY,
        "start_time",
        "end_time",
        "observations",
        _run_duration_hours().alias("down_hours"),
    )


def compute_reliability(
    sensors: DataFrame, fill_hours: int = FORWARD_FILL_HOURS
) -> DataFrame:
    """Compute each machine's maintenance stop count, mean uptime and downtime per stop, and availability.

    Only observed time counts: a status is forward-filled until the next one, for at most `fill_hours`. Readings with
    clock skew are excluded and counted in `set_aside_readings`.
    """
    blocks = _durations_by_block(
        _build_observations(sensors, has_status(MAINTENANCE), sound_clocks_only=True),
        fill_hours,
    )
    was_down = lag("ends_in_state", default=False).over(
        Window.partitionBy(*MACHINE_KEY).orderBy("block")
    )
    trailing_hours = hours_between(col("last_time"), col("last_held_until"))
    block_totals = blocks.select(
        *MACHINE_KEY,
        (col("state_entries") - (was_down & col("starts_in_state")).cast("int")).alias(
            "stops"
        ),
        (interval_to_hours(col("covered")) + trailing_hours).alias("hours"),
        (
            zeroifnull(interval_to_hours(col("in_state")))
            + trailing_hours * col("ends_in_state").cast("int")
        ).alias("down"),
    )
    clock_faults = (
        valid_readings(sensors)
        .select(*MACHINE_KEY, classify_clock_skew().alias("fault"))
        .dropna(subset="fault")
    )
    stops, observed_hours, down_hours = (
        F.sum(name) for name in ("stops", "hours", "down")
    )
    return (
        block_totals.unionByName(clock_faults, allowMissingColumns=True)
        .groupBy(*MACHINE_KEY)
        .agg(
            zeroifnull(stops).alias("stops"),
            safe_divide(observed_hours - down_hours, stops).alias(
                "mean_hours_between_stops"
            ),
            safe_divide(down_hours, stops).alias("mean_hours_to_repair"),
            percent(observed_hours - down_hours, observed_hours).alias(
                "availability_pct"
            ),
            count("fault").alias("set_aside_readings"),
        )
    )


def site_stays(sensors: DataFrame) -> DataFrame:
    """Return the date ranges each machine spent at one site. A day is assigned to the site of its last reading.

    Readings with clock skew are excluded; `set_aside_readings` is their count across all of the machine's stays.
    """
    last_site = F.max(struct("last_time", "site_id"))["site_id"]
    machine_window = Window.partitionBy("equipment_id")
    has_valid_clock = classify_clock_skew().isNull()
    return (
        valid_readings(sensors)
        .groupBy(*MACHINE_KEY, when(has_valid_clock, col("date")).alias("date"))
        .agg(
            F.max("reading_time").alias("last_time"),
            count_if(~has_valid_clock).alias("set_aside"),
        )
        .groupBy("equipment_id", "date")
        .agg(last_site.alias("site_id"), F.sum("set_aside").alias("set_aside"))
        .withColumn("set_aside", F.sum("set_aside").over(machine_window))
        .filter(col("date").isNotNull())
        .withColumn(
            "moved",
            lag("site_id").over(machine_window.orderBy("date")) != col("site_id"),
        )
        .withColumn(
            "stay_no", count_if("moved").over(machine_window.orderBy("date")) + 1
        )
        .groupBy("equipment_id", "stay_no", "site_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("reported_days"),
            F.max("set_aside").alias("set_aside_readings"),
        )
    )


def activity_intervals(
    sensors: DataFrame, fill_hours: int = FORWARD_FILL_HOURS
) -> DataFrame:
    """Return the intervals (`held_from` to `held_until`) in which a machine's status is known, flagged by `is_active`.

    An observation is forward-filled until the next one, for at most `fill_hours`. Within a block, observations that
    only extend an interval are merged into it. `known_until` is the end of the machine's previous interval. A
    machine's last observation is not forward-filled, and readings with clock skew are excluded.
    """
    time = col("reading_time")
    block_window = Window.partitionBy(*MACHINE_KEY, "block").orderBy("reading_time")
    previous_time = lag(time).over(block_window)
    has_next = lead(time).over(block_window).isNotNull()
    extends_interval = lag("state").over(block_window).eqNullSafe(col("state")) & (
        time - previous_time <= hours(fill_hours)
    )
    observations = (
        _build_observations(
            sensors, has_status(ACTIVE), sound_clocks_only=True, in_weeks=True
        )
        .withColumns(
            {"last_seen": previous_time, "is_merged": extends_interval & has_next}
        )
        .filter(~col("is_merged").eqNullSafe(True))
    )
    observation = struct("reading_time", "state", "last_seen")
    start_obs = col("preceding")[0]
    previous_obs = col("preceding")[1]

    def get_interval_end(obs: Column, next_obs: Column) -> Column:
        last_observed = coalesce(next_obs["last_seen"], obs["reading_time"])
        return when(
            obs.isNotNull(),
            least(next_obs["reading_time"], last_observed + hours(fill_hours)),
        )

    return (
        with_lagged_values(
            observations, MACHINE_KEY, col("block"), ["reading_time"], observation, 2
        )
        .filter(start_obs.isNotNull())
        .select(
            "site_id",
            start_obs["state"].alias("is_active"),
            start_obs["reading_time"].alias("held_from"),
            get_interval_end(start_obs, observation).alias("held_until"),
            get_interval_end(previous_obs, start_obs).alias("known_until"),
        )
    )


def summarize_status_transitions(sensors: DataFrame) -> DataFrame:
    """Count each site's machine status transitions, with the median time spent in the source status."""
    statuses = lit(STATUS_PRECEDENCE)
    runs = _runs(
        sensors.filter(col("status").isin(STATUS_PRECEDENCE)),
        array_position(statuses, col("status")),
    )
    completed_runs = runs.filter(col("end_time").isNotNull()).select(
        "site_id",
        statuses[col("state") - 1].alias("from_status"),
        statuses[col("next_state") - 1].alias("to_status"),
        _run_duration_hours().alias("hours"),
    )
    transition_key = ["site_id", "from_status", "to_status"]
    transitions = col("value_count")
    return exact_median(
        materialize(completed_runs, "stays"), transition_key, "hours"
    ).select(
        *transition_key,
        transitions.alias("transitions"),
        col("median").alias("median_stay_hours"),
        percent(
            transitions,
            F.sum(transitions).over(Window.partitionBy("site_id", "from_status")),
        ).alias("share_pct"),
    )


def hourly_status(
    sensors: DataFrame, fill_hours: int = FORWARD_FILL_HOURS
) -> DataFrame:
    """Forward-fill each machine's status to every hour boundary less than `fill_hours` after a reading.

    Only the latest reading up to each boundary is needed, so a machine's window has at most one row per hour.
    """
    time = col("reading_time")
    first_hour = col("first_hour")
    age_and_status = struct((first_hour - time).alias("age"), "status")
    hourly = (
        valid_readings(sensors.filter(col("status").isNotNull()))
        .withColumn("first_hour", ceil_hour(time))
        .groupBy(*MACHINE_KEY, first_hour)
        .agg(F.min(age_and_status).alias("latest"))
    )
    gap_hours = hours_between(
        first_hour,
        lead(first_hour).over(Window.partitionBy(*MACHINE_KEY).orderBy(first_hour)),
    )
    return (
        hourly.withColumn("held", least(gap_hours, lit(fill_hours)).cast("int"))
        .withColumn("step", explode(sequence(lit(0), col("held") - 1)))
        .select(
            *MACHINE_KEY,
            (first_hour + hours(1) * col("step")).alias("hour_start"),
            (first_hour - col("latest.age")).alias("observed_at"),
            "latest.status",
        )
    )


def _build_observations(
    sensors: DataFrame,
    state: Column,
    sound_clocks_only: bool = False,
    in_weeks: bool = False,
) -> DataFrame:
    """Deduplicate readings by machine and timestamp, keeping the highest `state` and assigning a time `block`.

    A cheap scan of the machine ids finds the hot keys, of which there are at most 2 / `HOT_KEY_SHARE`. They use
    hour or minute blocks instead of days and are deduplicated before the shuffle. The other readings would not
    benefit from either step, so they are shuffled and sorted only once. With `in_weeks` those use weekly blocks,
    which leaves far fewer boundary rows.
    """
    heavy_hitters = find_frequent_values(
        sensors, "equipment_id", HOT_KEY_SHARE
    ).collect()
    is_hot_key = col("equipment_id").isin(
        [row.equipment_id for row in heavy_hitters if row.estimate >= BUSY_READINGS]
    )
    hot_block_unit = (
        "minute"
        if any(row.estimate >= FLOOD_READINGS for row in heavy_hitters)
        else "hour"
    )
    time = col("reading_time")
    dedup_key = [*MACHINE_KEY, "reading_time"]
    clock_filter = classify_clock_skew().isNull() if sound_clocks_only else lit(True)
    regular_readings = (
        valid_readings(sensors.filter(~is_hot_key))
        .filter(clock_filter)
        .select(*dedup_key, state.alias("state"))
    )
    hot_readings = (
        valid_readings(sensors.filter(is_hot_key))
        .filter(clock_filter)
        .groupBy(*dedup_key)
        .agg(F.max(state).alias("state"))
    )
    previous_time = lag(time).over(
        Window.partitionBy(*MACHINE_KEY, "block").orderBy(time, desc("state"))
    )
    regular_block = (
        week_start(time.cast("date")).cast("timestamp_ntz")
        if in_weeks
        else floor_time(time, "day")
    )
    num_partitions = max(
        sensors.sparkSession.sparkContext.defaultParallelism,
        sensors.count() // READINGS_PER_TASK + 1,
    )
    return (
        regular_readings.withColumn("block", regular_block)
        .union(hot_readings.withColumn("block", floor_time(time, hot_block_unit)))
        .repartition(num_partitions, *MACHINE_KEY, "block")
        .withColumn("is_repeat", previous_time.eqNullSafe(time))
        .filter(~col("is_repeat"))
        .drop("is_repeat")
    )


def _durations_by_block(observations: DataFrame, fill_hours: int) -> DataFrame:
    """Compute each block's `covered` and `in_state` durations up to its last observation, and when that one expires.

    `state_entries` counts the block's runs in which the state is true.
    """

    def get_interval_end(time: Column, next_time: Column) -> Column:
        return least(coalesce(next_time, time), time + hours(fill_hours))

    time = col("reading_time")
    state = col("state")
    block_window = Window.partitionBy(*MACHINE_KEY, "block").orderBy(time)
    duration = get_interval_end(time, lead(time).over(block_window)) - time
    enters_state = state & ~lag(state, 1, False).over(block_window)
    next_block_time = lead("first_time").over(
        Window.partitionBy(*MACHINE_KEY).orderBy("block")
    )
    return (
        observations.withColumns({"held": duration, "enters": enters_state})
        .groupBy(*MACHINE_KEY, "block")
        .agg(
            F.sum("held").alias("covered"),
            F.sum(when(state, col("held"))).alias("in_state"),
            count_if("enters").alias("state_entries"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            min_by(state, time).alias("starts_in_state"),
            max_by(state, time).alias("ends_in_state"),
        )
        .withColumn(
            "last_held_until", get_interval_end(col("last_time"), next_block_time)
        )
    )


def _runs(sensors: DataFrame, state: Column) -> DataFrame:
    return find_state_runs(
        _build_observations(sensors, state, in_weeks=True),
        MACHINE_KEY,
        col("block"),
        "reading_time",
        "state",
    )


def _run_duration_hours() -> Column:
    return hours_between(col("start_time"), col("end_time"))
