"""Check that the incremental load recomputes only the site-days that have changed."""

from pithead.plans import history
from tests.builders import make_df, collect_tuples


def test_previously_loaded_rows_do_not_trigger_recomputation(
    spark, tmp_path, monkeypatch
):
    logs = [(day, 1, f"2025-05-0{day}", 1, "Day", "10", "4.0") for day in (1, 2)]
    empty_dfs = make_df(spark, "equipment_sensors", []), make_df(
        spark, "weather_daily", []
    )
    job = history.ProductionHistory(spark, str(tmp_path))
    original_revise = history.revise_metrics
    recomputed_dates = []

    def revise_metrics_spy(metrics, days_df, *args):
        recomputed_dates.append(collect_tuples(days_df.select("date")))
        original_revise(metrics, days_df, *args)

    monkeypatch.setattr(history, "revise_metrics", revise_metrics_spy)
    for snapshot in (logs[:1], logs, logs):
        job.load_tables(make_df(spark, "production_logs", snapshot), *empty_dfs)
    assert recomputed_dates == [[("2025-05-01",)], [("2025-05-02",)]]
