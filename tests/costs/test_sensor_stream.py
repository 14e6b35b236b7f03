"""Check that the sensor stream does not collect stored machine-days or one task result per file to the driver."""

from pithead.session import session_settings
from pithead.streaming.fleet import SensorFileIngest
from tests.builders import SENSOR_HEADER, write_source_file
from tests.costs.stages import recorded_stages
from tests.test_streaming import StreamHarness

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_default_session_avoids_one_listing_task_per_file(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    num_files = 100 + 8 * spark.sparkContext.defaultParallelism
    job = SensorFileIngest(spark, harness.result)
    for file_id in range(num_files):
        write_source_file(
            harness.files, 1, file_id, SENSOR_HEADER + "2025-05-01 08:00:00,A,active,1"
        )
    with session_settings(spark, {LISTING_PARALLELISM_KEY: "10000"}), recorded_stages(
        spark
    ) as stages:
        spark.conf.unset(LISTING_PARALLELISM_KEY)
        harness.run(job, harness.files)
    assert max(stage.numTasks() for stage in stages) < num_files / 2
    assert job.read().first().reading_count == num_files


def test_large_set_of_updated_totals_is_not_broadcast(spark, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path)
    job = SensorFileIngest(spark, harness.result)
    content = SENSOR_HEADER + "".join(
        f"2025-05-01 08:00:00,M{machine},active,1\n" for machine in range(25_000)
    )
    for file_id in (1, 2):
        harness.run(job, write_source_file(harness.files, 1, file_id, content))
    job.read().explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert job.read().filter("reading_count = 2").count() == 25_000
