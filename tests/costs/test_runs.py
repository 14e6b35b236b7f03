"""Check that finding runs of consecutive identical statuses uses bounded memory per task."""

from pyspark.sql.functions import expr

from pithead.operators.sequences import find_state_runs
from pithead.reports import timelines
from tests.builders import assert_rows, make_df
from tests.costs.stages import recorded_stages


def test_find_state_runs_avoids_hash_aggregation(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id AS time", "id % 3 AS level")
    find_state_runs(df, ["key"], expr("time div 10"), "time", "level").explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_sort_task_count_scales_with_reading_count(spark, monkeypatch):
    monkeypatch.setattr(timelines, "READINGS_PER_TASK", 1)
    times = [f"2025-05-01 08:{minute:02d}:00" for minute in range(60)]
    readings = [
        (1, time, "A", "idle" if minute < 30 else "active", 1.0, time)
        for minute, time in enumerate(times)
    ]
    with recorded_stages(spark) as stages:
        transitions_df = timelines.summarize_status_transitions(
            make_df(spark, "equipment_sensors", readings)
        )
    assert_rows(transitions_df, [(1, "idle", "active", 1, 0.5, 100)])
    assert max(stage.numTasks() for stage in stages) >= 60
