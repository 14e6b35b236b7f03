"""Check that jobs pack small files into few tasks, even in sessions not created by this library."""

from pithead.plans.etl import JobSettings, run_detail_job
from pithead.session import session_settings
from tests.builders import write_source_file
from tests.costs.stages import recorded_stages

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    for file_id in range(1000):
        folder = write_source_file(tmp_path / "dumps", 1, file_id, "-- no logs")
    settings = JobSettings(weather=None, problem_folder=str(tmp_path / "problems"))
    with session_settings(
        spark, {OPEN_COST_KEY: "4m", "spark.sql.files.minPartitionNum": "4"}
    ):
        spark.conf.unset(OPEN_COST_KEY)
        with recorded_stages(spark) as stages:
            run_detail_job(spark, folder, folder, "metrics", settings)
        assert spark.conf.get(OPEN_COST_KEY, None) is None
    assert max(stage.numTasks() for stage in stages) <= 8
