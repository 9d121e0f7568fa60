"""Hold out the last day of the history and report model metrics against a baseline."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import DAY, period_start
from adtally.inputs import get_latest_arrival_time

# Prior CTR that the models assume before observing any traffic.
PRIOR_RATE = 0.2

_log = logging.getLogger(__name__)


class Backtest(NamedTuple):
    predictions: DataFrame
    # A single row with the ``metric`` name and its ``model`` and ``baseline`` values.
    evaluation: DataFrame


def start_of_last_day(history: DataFrame) -> Column:
    """Return the start of the UTC day containing the latest arrival time, as a literal."""
    return period_start(get_latest_arrival_time(history), DAY)


def report_evaluation(scores: DataFrame, metric: str, output_dir: str) -> DataFrame:
    """Write one row of ``model`` and ``baseline`` scores to ``output_dir/evaluation`` and log it."""
    evaluation = scores.select(F.lit(metric).alias("metric"), "*")
    path = f"{output_dir}/evaluation"
    evaluation.write.json(path)
    saved_evaluation = scores.sparkSession.read.schema(evaluation.schema).json(path)
    _log.info("%s: model %s, baseline %s", *saved_evaluation.first())
    return saved_evaluation
