"""Dry runs that preview how merging dumps or applying corrections would change published metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    inline,
    lit,
    struct,
)

from pithead.functions.measures import total_tons
from pithead.operators.ranking import latest_per_key
from pithead.plans.corrections import void_batches, get_latest_changes
from pithead.plans.merges import DUMP_ORDER
from pithead.schemas import MINE_DAY_KEY, SHIFT_KEY


def find_restated_shifts(logs: DataFrame, dumped_logs: DataFrame) -> DataFrame:
    """Return the stored shifts whose tons or grade differ in the dumps, with the values from both versions."""

    def get_latest_per_shift(
        df: DataFrame, order_by: list[str], prefix: str
    ) -> DataFrame:
        tons = col("tons_extracted").alias(f"{prefix}_tons")
        grade = col("quality_grade").alias(f"{prefix}_grade")
        return latest_per_key(
            df.select(*SHIFT_KEY, *order_by, tons, grade), SHIFT_KEY, order_by
        )

    return (
        get_latest_per_shift(logs, ["log_id"], "stored")
        .join(
            get_latest_per_shift(dumped_logs, DUMP_ORDER, "dumped").drop("tuple_no"),
            SHIFT_KEY,
        )
        .filter(
            ~(
                equal_null("stored_tons", "dumped_tons")
                & equal_null("stored_grade", "dumped_grade")
            )
        )
    )


def compute_correction_impact(
    logs: DataFrame, changes: DataFrame, mines: DataFrame
) -> DataFrame:
    """Compute the removed, added and net tons for each mine-day whose total the valid corrections would change."""
    latest_changes = get_latest_changes(changes, void_batches(changes, mines))
    old_versions, new_versions = (
        df.select(
            "log_id",
            struct(
                *MINE_DAY_KEY, "tons_extracted", lit(version).alias("version")
            ).alias(version),
        )
        for df, version in ((logs, "old"), (latest_changes, "new"))
    )
    removed_tons, added_tons = (
        total_tons(col("version") == version) for version in ("old", "new")
    )
    return (
        new_versions.join(old_versions, "log_id", "left")
        .select(inline(array_compact(array("old", "new"))))
        .groupBy(*MINE_DAY_KEY)
        .agg(
            removed_tons.cast("double").alias("removed_tons"),
            added_tons.cast("double").alias("added_tons"),
            (added_tons - removed_tons).cast("double").alias("change_tons"),
        )
        .filter(col("change_tons") != 0)
    )
