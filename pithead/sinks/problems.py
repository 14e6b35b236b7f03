"""Persist a complete record of the inputs that a run could not process."""

import datetime
import logging
import uuid

from pyspark.sql import DataFrame

MAX_LOGGED_EXAMPLES = 3

logger = logging.getLogger(__name__)


def write_issues(issues_df: DataFrame, folder: str, label: str) -> DataFrame:
    """Write `issues_df` under `folder` and return the stored rows. If there are any, log the path and a sample.

    Each run writes to its own `run=<UTC time>-<id>` partition, so reading `folder` returns the issues of all runs.
    """
    run_path = f"{folder}/run={datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    issues_df.write.parquet(run_path)
    stored_df = issues_df.sparkSession.read.schema(issues_df.schema).parquet(run_path)
    if examples := stored_df.take(MAX_LOGGED_EXAMPLES):
        logger.warning(
            "%s; all are listed in %s, such as %s",
            label,
            run_path,
            [row.asDict() for row in examples],
        )
    return stored_df
