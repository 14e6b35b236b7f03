import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pithead.functions import clock, measures, parsing
from pithead.functions.statistics import correlation
from pithead.session import session_settings
from tests.builders import make_df, collect_tuples


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        zip(
            values,
            (
                result
                for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_preserves_wall_clock_time(spark, ansi):
    expected = {
        "2025-01-01 01:30:00": "2025-01-01 01:30:00",
        "2025-01-01T01:30:00+07:00": "2025-01-01 01:30:00",
        "  2025-01-01T23:59:59.5Z ": "2025-01-01 23:59:59.500000",
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
        "2024-02-29 00:00:00.000001-23:00": "2024-02-29 00:00:00.000001",
        "2025-02-29 00:00:00": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 10:00:60": None,
        "2025-01-01 10:00": None,
        "2025-01-01 10:00:00.1234567": None,
        "2025-01-01 10:00:00 UTC": None,
        "2025-01-01 10:00:00\n": None,
        "\t2025-01-01 10:00:00": None,
        "2025-1-01 10:00:00.": None,
        "2025-01-01 10:00:0Z": None,
        "2025-01-01 10:00:0 ": None,
        "+025-01-01 10:00:00": None,
        "0000-01-01 00:00:00": None,
        "": None,
        None: None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_to_values(spark, parsing.parse_timestamp, list(expected)) == expected
        )


def test_to_iso_timestamp_converts_custom_formats(spark):
    expected = {
        "09/03/2025 02:30": "2025-03-09 02:30:00",
        "30/02/2025 02:30": None,
        "soon": None,
        None: None,
    }
    assert (
        apply_to_values(
            spark,
            lambda col: parsing.to_iso_timestamp(col, "dd/MM/yyyy HH:mm"),
            list(expected),
        )
        == expected
    )


def test_invalid_dates_are_null_in_parse_date_and_raise_in_require_date(spark):
    expected = {
        "2025-02-28": "2025-02-28",
        "2025-02-30": None,
        "2025-2-3": None,
        "2025-02-03T00:00": None,
    }
    assert apply_to_values(spark, parsing.parse_date, list(expected)) == expected
    assert apply_to_values(spark, parsing.require_date, ["2025-02-28", None]) == {
        "2025-02-28": "2025-02-28",
        None: None,
    }
    with pytest.raises(PySparkException, match="2025-02-30"):
        apply_to_values(spark, parsing.require_date, ["2025-02-30"])


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 1.5 ": 1.5, "-2": -2, "+.5": 0.5, "4.": 4, "1E3": 1000}
    invalid = dict.fromkeys(
        ["1e999", "Infinity", "NaN", "1f", "0x1p3", "1,5", ".", "", "\t1", "\u0661"]
    )
    assert (
        apply_to_values(spark, parsing.parse_number, [*valid, *invalid])
        == valid | invalid
    )


def test_normalized_label_lowercases_only_ascii_letters(spark):
    assert apply_to_values(spark, parsing.normalized_label, [" ÉTÉ\t "]) == {
        " ÉTÉ\t ": "ÉtÉ\t"
    }


def test_hour_rounding_is_unaffected_by_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        "2025-03-09 02:00:00",
        "2025-03-09 01:00:00.000001",
        "1969-12-31 23:30:00",
    ]
    assert list(
        apply_to_values(
            spark,
            lambda col: clock.floor_time(col, "hour"),
            timestamps,
            "timestamp_ntz",
        ).values()
    ) == [
        "2025-03-09 02:00:00",
        "2025-03-09 01:00:00",
        "1969-12-31 23:00:00",
    ]
    assert list(
        apply_to_values(spark, clock.ceil_hour, timestamps, "timestamp_ntz").values()
    ) == [
        "2025-03-09 02:00:00",
        "2025-03-09 02:00:00",
        "1970-01-01 00:00:00",
    ]


def test_clamped_tons_preserves_nulls(spark):
    logs_df = make_df(
        spark, "tons_extracted decimal(10,2)", [("-1.5",), ("2.25",), (None,)]
    )
    assert collect_tuples(logs_df.select(measures.clamped_tons())) == [
        (0,),
        (2.25,),
        (None,),
    ]


def test_all_null_groups_have_zero_sum_and_null_mean(spark):
    schema = "tons_extracted decimal(10,2), quality_grade decimal(3,1), fuel_consumption double, status string"
    totals_df = make_df(spark, schema, [(None,) * 4]).agg(
        measures.total_tons(),
        measures.mean_grade(),
        measures.total_fuel(),
        measures.utilization(),
    )
    assert collect_tuples(totals_df) == [(0, None, 0, 0)]


def test_mean_grade_has_double_precision(spark):
    grades_df = make_df(
        spark, "quality_grade decimal(3,1)", [("4.0",), ("4.0",), ("4.1",)]
    )
    assert grades_df.agg(measures.mean_grade()).first()[0] == pytest.approx(
        12.1 / 3, rel=1e-15
    )


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    df = make_df(
        spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.0, None)]
    )
    assert collect_tuples(
        df.agg(
            correlation(F.col("x"), F.col("y")), correlation(F.col("y"), -F.col("y"))
        )
    ) == [(None, -1)]
