"""Schemas of the input tables and metrics, and the key columns used across the library.

A site is a group of mines that share one fleet of machines and one weather location. Machines belong to a site,
never to a mine, so production and telemetry are joined on site and date.
"""

SITE_DAY_KEY = ["site_id", "date"]
DAY_SITE_KEY = ["date", "site_id"]
MINE_KEY = ["site_id", "mine_id"]
MINE_DAY_KEY = ["site_id", "date", "mine_id"]
SHIFT_KEY = ["site_id", "date", "mine_id", "shift"]
MACHINE_KEY = ["site_id", "equipment_id"]
MACHINE_DAY_KEY = ["site_id", "date", "equipment_id"]

SHIFT_LOG_SCHEMA = (
    "site_id bigint, date date, mine_id bigint, shift string, "
    "tons_extracted decimal(10,2), quality_grade decimal(3,1)"
)
SOURCE_FILE_SCHEMA = "file_id bigint, site_id bigint, file_name string, content string"

TABLE_SCHEMAS = {
    "sites": "site_id bigint, latitude decimal(7,4), longitude decimal(7,4), timezone string",
    "mines": (
        "mine_id bigint, site_id bigint, mine_code string, mine_name string, location string, "
        "operational_status string"
    ),
    "production_logs": f"log_id bigint, {SHIFT_LOG_SCHEMA}",
    "log_changes": f"change_id bigint, batch_id bigint, log_id bigint, {SHIFT_LOG_SCHEMA}",
    "equipment_sensors": (
        "site_id bigint, timestamp string, equipment_id string, status string, fuel_consumption double, "
        "received_at timestamp_ntz"
    ),
    "weather_daily": "site_id bigint, date date, temperature_2m_mean double, precipitation_sum double",
    "weather_responses": (
        "response_id bigint, site_id bigint, start_date date, end_date date, http_status int, body string"
    ),
    "dump_files": SOURCE_FILE_SCHEMA,
    "sensor_files": SOURCE_FILE_SCHEMA,
}

SAME_DAY_METRICS_SCHEMA = (
    "site_id bigint, date date, mine_id bigint, total_production_daily double, average_quality_grade double, "
    "equipment_utilization double, fuel_efficiency double, rainfall_mm double"
)
DAILY_METRICS_SCHEMA = f"{SAME_DAY_METRICS_SCHEMA}, weather_impact double"
DETAIL_METRICS_SCHEMA = (
    "site_id bigint, date date, mine_id bigint, total_production_daily double, average_quality_grade double, "
    "equipment_id string, equipment_utilization double, fuel_efficiency double, rainfall_mm double, "
    "weather_impact double"
)

# The date is the leading key column of stored metrics, so date-range reads can skip most of a table.
METRICS_KEY = ["date", "mine_id", "site_id"]
