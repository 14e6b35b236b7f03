"""Check that the nearest-site search does not shuffle every candidate grid cell."""

from pithead.reports import nearest_rainfall
from pithead.reports.nearest_rainfall import impute_rainfall_from_nearest_site
from pithead.session import session_settings
from pithead.storage import materialize
from tests.builders import assert_rows
from tests.costs.stages import recorded_stages


def test_dense_site_search_shuffles_few_rows(spark):
    sites_df = spark.range(2000).selectExpr(
        "id AS site_id",
        "id div 100 * 0.4 AS latitude",
        "id % 100 div 2 * 0.4 + id % 2 * 0.1 AS longitude",
    )
    days_df = sites_df.selectExpr("site_id", "DATE '2025-05-01' AS date")
    weather_df = days_df.filter("site_id % 2 = 0").selectExpr(
        "*", "20d AS temperature_2m_mean", "1d AS precipitation_sum"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        imputed_df = impute_rainfall_from_nearest_site(
            days_df, weather_df, sites_df
        ).select("site_id", "source_site_id")
        assert_rows(
            imputed_df, [(site_id, site_id - 1) for site_id in range(1, 2000, 2)]
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 25_000


def test_large_weather_table_is_not_broadcast_in_anti_join(spark, capsys, monkeypatch):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(nearest_rainfall, "materialize", explain_and_materialize)
    sites_df = spark.range(3).selectExpr(
        "id AS site_id", "id * 0.5 AS latitude", "100.0 AS longitude"
    )
    days_df = spark.range(30_000).selectExpr(
        "id div 100 + 1 AS site_id", "date_add('2025-01-01', int(id % 100)) AS date"
    )
    weather_df = materialize(
        days_df.selectExpr(
            "*", "20d AS temperature_2m_mean", "1d AS precipitation_sum"
        ),
        "weather",
    )
    imputed_df = impute_rainfall_from_nearest_site(
        sites_df.selectExpr("site_id", "DATE '2025-02-01' AS date"),
        weather_df,
        sites_df,
    )
    (anti_join_line,) = [
        line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line
    ]
    assert "Broadcast" not in anti_join_line
    assert_rows(imputed_df.select("site_id", "source_site_id"), [(0, 1)])
