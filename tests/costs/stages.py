"""Capture Spark stage metrics for a block of test code."""

from contextlib import contextmanager


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages that ran inside the block."""
    context = spark.sparkContext._jsc.sc()

    def get_recent_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(400)
        )
        return list(map(stages.apply, range(stages.size())))

    last_stage_id = max((stage.stageId() for stage in get_recent_stages()), default=-1)
    new_stages = []
    yield new_stages
    new_stages.extend(
        stage for stage in get_recent_stages() if stage.stageId() > last_stage_id
    )
