"""Check that the logs in a micro-batch are not collected to the driver."""

from pithead.streaming.production import DumpIngest
from tests.builders import LOG_INSERT, write_source_file
from tests.costs.stages import recorded_stages
from tests.test_streaming import StreamHarness


def test_large_redelivery_is_not_collected_to_driver(spark, tmp_path):
    def make_dump(tons):
        return (
            LOG_INSERT
            + ",".join(
                f"('2025-05-01', {mine_id}, 'Day', {tons}, 4.0)"
                for mine_id in range(25_000)
            )
            + ";"
        )

    harness = StreamHarness(spark, tmp_path)
    job = DumpIngest(spark, harness.result)
    harness.run(job, write_source_file(harness.files, 1, 1, make_dump(1)))
    with recorded_stages(spark) as stages:
        harness.run(job, write_source_file(harness.files, 1, 2, make_dump(2)))
    assert sum(stage.resultSize() for stage in stages) < 1_500_000
    assert job.read().filter("total_production_daily = 2").count() == 25_000
