"""Predict which machines will go into maintenance the next day."""

import datetime
import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    exp,
    lag,
    lead,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from pithead.functions.measures import ACTIVE, IDLE, MAINTENANCE, has_status
from pithead.functions.statistics import clamp, linear_score, has_multiple_values
from pithead.schemas import MACHINE_KEY
from pithead.storage import materialize

# A larger drift in daily mean log fuel from the machine's historical mean indicates bad data rather than wear.
DRIFT_RANGE = (-0.3, 0.3)

logger = logging.getLogger(__name__)


class RiskScores(NamedTuple):
    """Scored machine-days and their ROC AUC, which is None unless both classes are present."""

    scores: DataFrame
    area_under_roc: float | None


def score_maintenance_risk(readings: DataFrame, cutoff: datetime.date) -> RiskScores:
    """Train on machine-days before `cutoff` and return the predicted `risk` and true `label` for the rest.

    Wear increases fuel consumption, so the logistic regression uses fuel drift and time since the last
    maintenance as features. No feature uses readings after the row's date. Unless the training set contains
    both classes, the risk falls back to the Laplace-smoothed positive rate.
    """
    examples = materialize(_build_examples(readings), "maintenance-examples")
    label = col("label")
    is_training = col("date") < cutoff
    train_count, positive_count, can_evaluate = examples.agg(
        count_if(is_training),
        count_if(is_training & (label == 1)),
        has_multiple_values(when(~is_training, label)),
    ).first()
    risk = lit((positive_count + 1) / (train_count + 2))
    if 0 < positive_count < train_count:
        train_df = examples.filter(is_training).select(
            array_to_vector(col("features")).alias("features"), label
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        risk = 1 / (
            1 + exp(-linear_score(col("features"), model.coefficients, model.intercept))
        )
    scores = examples.filter(~is_training).select(
        *MACHINE_KEY, "date", label, risk.alias("risk")
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scores)
        if can_evaluate
        else None
    )
    logger.info("Area under the ROC curve of the maintenance risk: %s", auc)
    return RiskScores(scores, auc)


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build features and labels for machine-days that have no maintenance and have readings the next day."""
    fuel = col("fuel_consumption")
    log_fuel = when(fuel < float("inf"), log(fuel))
    daily_stats = readings.groupBy(*MACHINE_KEY, "date").agg(
        F.max(has_status(MAINTENANCE)).alias("serviced"),
        *[
            avg(when(has_status(status), log_fuel)).alias(status)
            for status in (ACTIVE, IDLE)
        ],
    )
    machine_window = Window.partitionBy(*MACHINE_KEY).orderBy("date")
    history_window = machine_window.rowsBetween(Window.unboundedPreceding, -1)
    drifts = {
        f"{status}_drift": clamp(
            zeroifnull(col(status) - avg(status).over(history_window)), *DRIFT_RANGE
        )
        for status in (ACTIVE, IDLE)
    }
    days_since_service = datediff(
        "date", F.max(when(col("serviced"), col("date"))).over(history_window)
    )
    features = [
        *map(col, drifts),
        *[
            lag(f"{ACTIVE}_drift", offset, 0.0).over(machine_window)
            for offset in (1, 2)
        ],
        log1p(zeroifnull(days_since_service)),
        days_since_service.isNull().cast("double"),
    ]
    return (
        daily_stats.withColumns(drifts)
        .withColumns(
            {
                "features": array(*features),
                "label": lead("serviced").over(machine_window).cast("int"),
                "next_date": lead("date").over(machine_window),
            }
        )
        .filter(~col("serviced") & (datediff("next_date", "date") == 1))
        .select(*MACHINE_KEY, "date", "label", "features")
    )
