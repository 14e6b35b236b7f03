"""Upsert incoming logs, mines and weather into their history tables.

Each merge is idempotent and replaces full rows by key in a single commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pithead.operators.ranking import latest_per_key
from pithead.plans.daily import known_weather
from pithead.schemas import SHIFT_LOG_SCHEMA, TABLE_SCHEMAS
from pithead.sinks.keyed_table import KeyedTable

DUMP_ORDER = ["file_id", "tuple_no"]


def open_shift_history(folder: str, logs: DataFrame) -> KeyedTable:
    """Open the shift history table. If new, seed it with the latest log per mine, date and shift."""
    keys = ["date", "mine_id", "site_id", "shift"]
    latest_logs = (
        latest_per_key(logs, keys, ["log_id"])
        .drop("log_id")
        .withColumn("origin", lit("history"))
    )
    return KeyedTable(
        logs.sparkSession, folder, f"{SHIFT_LOG_SCHEMA}, origin string", keys
    ).seeded(latest_logs)


def merge_dumped_logs(history: KeyedTable, parsed_logs: DataFrame) -> None:
    """Upsert dump rows by shift key, as they have no `log_id`. The latest file's last tuple takes precedence."""
    updates = parsed_logs.select(
        *history.keys, *DUMP_ORDER, "tons_extracted", "quality_grade"
    )
    history.upsert(updates.withColumn("origin", lit("dump")), DUMP_ORDER)


def open_mines_table(folder: str, mines: DataFrame) -> KeyedTable:
    """Open the mines table, which tracks the `file_id` that last updated each row. If new, seed it from `mines`."""
    table = KeyedTable(
        mines.sparkSession,
        folder,
        f"{TABLE_SCHEMAS['mines']}, file_id bigint",
        ["mine_id"],
    )
    return table.seeded(mines.withColumn("file_id", lit(None)))


def merge_dumped_mines(mines: KeyedTable, parsed_mines: DataFrame) -> None:
    """Upsert mine records parsed from dumps. The latest file's last tuple takes precedence."""
    mines.upsert(parsed_mines.drop("file_name"), DUMP_ORDER)


def open_weather_history(folder: str, weather: DataFrame) -> KeyedTable:
    """Open the daily weather table, which tracks each row's source `response_id`. If new, seed it from `weather`."""
    schema = f"{TABLE_SCHEMAS['weather_daily']}, response_id bigint"
    table = KeyedTable(weather.sparkSession, folder, schema, ["date", "site_id"])
    return table.seeded(known_weather(weather).withColumn("response_id", lit(None)))


def merge_fetched_weather(history: KeyedTable, fetched_weather: DataFrame) -> None:
    """Upsert daily weather. The latest response's last entry takes precedence, even if its values are null."""
    history.upsert(fetched_weather, ["response_id", "entry_no"])
