import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from pithead.quality.files import audit_dumps
from pithead.quality.records import read_validated_readings, validate_and_write_readings
from pithead.sinks.keyed_table import DELETED_COLUMN
from pithead.sinks.layouts import read_in_stored_order, write_sorted
from pithead.sinks.warehouse import (
    METRICS_TABLE,
    append_rows,
    get_keyed_table,
    create_scratch_database,
    set_up_warehouse,
)
from tests.builders import (
    LOG_INSERT,
    assert_rows,
    make_files_df,
    make_df,
    collect_tuples,
)

TOTALS_SCHEMA = "date date, mine_id bigint, tons double"
ROW = ("2025-03-09", 1, 2.5)


@pytest.fixture
def table(spark):
    return f"{create_scratch_database(spark)}.totals"


def test_setup_creates_two_empty_tables_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        set_up_warehouse(spark, "fresh_warehouse", str(tmp_path / "it's here"))
    assert len(spark.catalog.listTables("fresh_warehouse")) == 2
    metrics = spark.table(f"fresh_warehouse.{METRICS_TABLE}")
    assert metrics.collect() == []
    assert [dtype for _, dtype in metrics.dtypes] == [
        "bigint",
        "date",
        "bigint",
        "double",
    ] + ["float"] * 4
    append_rows(make_df(spark, TOTALS_SCHEMA, [ROW]), "fresh_warehouse.totals")
    assert list((tmp_path / "it's here" / "totals").glob("*.parquet"))


def test_append_keeps_duplicates_and_casts_date_column(spark, table):
    append_rows(
        make_df(spark, "date timestamp_ntz, mine_id bigint, tons double", [ROW]), table
    )
    append_rows(
        make_df(spark, "tons double, mine_id int, date string", [ROW[::-1]]), table
    )
    assert collect_tuples(spark.table(table)) == [ROW, ROW]


def test_rejected_and_failed_appends_write_nothing(spark, table):
    df = make_df(spark, TOTALS_SCHEMA, [ROW])
    append_rows(df, table)
    for mismatched_df in (df.drop("tons"), df.withColumn("extra", lit(1))):
        with pytest.raises(ValueError, match="do not match"):
            append_rows(mismatched_df, table)
    with pytest.raises(PySparkException):
        append_rows(df.withColumn("tons", raise_error("broken").cast("double")), table)
    assert collect_tuples(spark.table(table)) == [ROW]


def test_append_recovers_rows_and_schema_of_table_dropped_from_catalog(spark, table):
    df = make_df(spark, TOTALS_SCHEMA, [ROW])
    append_rows(df, table)
    spark.sql(f"DROP TABLE {table}")
    with pytest.raises(ValueError, match="do not match"):
        append_rows(df.drop("tons"), table)
    append_rows(df, table)
    assert collect_tuples(spark.table(table)) == [ROW, ROW]


def test_get_keyed_table_rejects_existing_append_only_table(spark, table):
    append_rows(make_df(spark, TOTALS_SCHEMA, [ROW]), table)
    with pytest.raises(ValueError, match="cannot take upserts"):
        get_keyed_table(spark, table, TOTALS_SCHEMA, ["date"])


def test_reading_by_table_name_returns_latest_commit(spark, table):
    totals = get_keyed_table(spark, table, TOTALS_SCHEMA, ["date", "mine_id"])
    batches = [[(1, 1.0, False), (2, 2.0, False)], [(1, 5.0, False), (3, 3.0, False)]]
    batches.append([(1, None, False), (2, None, True)])
    for batch in batches:
        totals.upsert(
            make_df(
                spark,
                f"{TOTALS_SCHEMA}, {DELETED_COLUMN} boolean",
                [("2025-03-09", *row) for row in batch],
            )
        )
        assert_rows(spark.table(table), collect_tuples(totals.read()))
    with pytest.raises(PySparkException, match="is null"):
        totals.upsert(make_df(spark, TOTALS_SCHEMA, [ROW, (None, 1, 1.0)]))
    assert_rows(spark.table(table), [("2025-03-09", 1, None), ("2025-03-09", 3, 3)])


def test_write_sorted_orders_rows_across_files_and_splits_hot_key(spark, tmp_path):
    folder = tmp_path / "sorted"
    sort_columns = ["key", "id"]
    df = spark.range(2000).select(
        when(col("id") % 2 == 0, 5).otherwise(col("id") % 11).alias("key"), "id"
    )
    write_sorted(df, str(folder), sort_columns, files=8)

    tables = map(pq.read_table, folder.glob("*.parquet"))
    rows_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    expected = sorted(collect_tuples(df))
    assert list(itertools.chain(*rows_per_file)) == expected
    assert max(map(len, rows_per_file)) < 500
    numbered_df = read_in_stored_order(spark, str(folder), sort_columns)
    assert_rows(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(expected, 1)]
    )


def test_partitions_valid_readings_by_date_and_quarantines_invalid_readings(
    spark, tmp_path
):
    received_at = "2025-01-03 00:00:00"
    sensors = [
        (1, "2025-01-01T23:00:00-05:00", "A", "active", float("nan"), received_at),
        (1, "2025-01-02 01:00:00", None, "idle", 1.0, received_at),
        (1, "never", None, "idle", 1.0, received_at),
    ]
    validate_and_write_readings(
        make_df(spark, "equipment_sensors", sensors), str(tmp_path)
    )
    valid_df, quarantine_df = read_validated_readings(spark, str(tmp_path))

    assert [path.name for path in (tmp_path / "verdict=clean").iterdir()] == [
        "date=2025-01-01"
    ]
    assert collect_tuples(
        valid_df.select("date", "fuel_consumption", "reject_reason")
    ) == [("2025-01-01", None, None)]
    assert_rows(
        quarantine_df.select("raw_timestamp", "date", "reject_reason"),
        [
            ("2025-01-02 01:00:00", "2025-01-02", "no_equipment"),
            ("never", None, "bad_timestamp"),
        ],
    )


def test_rejected_dumps_are_quarantined_with_full_content(spark, tmp_path):
    # This dump is intentionally corrupted.
    corrupted_dump = LOG_INSERT + "(1, 2);"
    audit_dumps(make_files_df(spark, "-- nothing", corrupted_dump), str(tmp_path))
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [
        (2, 1, "file", corrupted_dump)
    ]
