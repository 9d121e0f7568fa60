"""Streaming impression scoring with a click model trained online on impression outcomes.

The model is beta-binomial: an ad's recent share of clicked impressions, shrunk toward the global
rate. It updates in fixed event-time steps and uses an outcome only from the step after it became
known, so scores depend on neither future records nor batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, period_number, add_seconds
from adtally.functions.rates import sum_aggs
from adtally.models.holdout import PRIOR_RATE
from adtally.operators.skew import lookup
from adtally.sources.scratch import scratch_path
from adtally.sources.versioned import VersionedTable
from adtally.streaming.outcomes import ATTRIBUTION_WINDOW, OutcomeTracker
from adtally.streaming.replay import parse_events_and_markers, replay_logs
from adtally.streaming.runner import DEFAULT_LATENESS, Run, run_batches, state_table

STEP_SECONDS = 30
# Outcomes expire after this many steps so that the model adapts to drift in an ad's rate.
LOOKBACK_STEPS = 30 * MINUTE // STEP_SECONDS
# Prior strength: the global rate has the weight of this many of an ad's own impressions.
PRIOR_IMPRESSIONS = 25

_COUNT_COLUMNS = ("shown", "clicked")
_MODEL_SCHEMA = "ad_id STRING, step BIGINT, shown BIGINT, clicked BIGINT"
_SCORES_SCHEMA = "seq BIGINT, ad_id STRING, probability DOUBLE"


def _update_model(model: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Drop expired steps from the model's counts per ad and step, and add the new ``outcomes``."""
    latest_step = model.agg(F.max("step")).scalar()
    effective_step = (
        period_number(add_seconds("ts", ATTRIBUTION_WINDOW), STEP_SECONDS) + 1
    )
    new_counts = outcomes.withColumn("step", effective_step).selectExpr(
        "ad_id", "step", "1 AS shown", "int(clicks > 0) AS clicked"
    )
    return (
        model.filter(F.col("step") >= latest_step - LOOKBACK_STEPS)
        .unionByName(new_counts)
        .groupBy("ad_id", "step")
        .agg(*sum_aggs(*_COUNT_COLUMNS))
    )


def _sum_recent_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Return rolling sums of the counts over the lookback window, per key and step."""
    lookback_spec = (
        Window.partitionBy(*keys).orderBy("step").rangeBetween(1 - LOOKBACK_STEPS, 0)
    )
    per_step = counts.groupBy(*keys, "step").agg(*sum_aggs(*_COUNT_COLUMNS))
    return per_step.withColumns(
        {name: F.sum(name).over(lookback_spec) for name in _COUNT_COLUMNS}
    )


def _shrink_to_prior(prior: Column) -> Column:
    return (F.col("clicked") + prior * PRIOR_IMPRESSIONS) / (
        F.col("shown") + PRIOR_IMPRESSIONS
    )


def _score_impressions(model: DataFrame, impressions: DataFrame) -> DataFrame:
    """Score each impression with the model's click ``probability`` for its ad and step."""
    to_score = impressions.select(
        "seq", "ad_id", period_number("ts", STEP_SECONDS).alias("step")
    )
    # Pad with zero counts so that every ad and step being scored has a row.
    counts = model.unionByName(
        to_score.selectExpr("ad_id", "step", "0 AS shown", "0 AS clicked")
    )
    global_rate = _shrink_to_prior(F.lit(PRIOR_RATE)).alias("overall")
    probabilities = (
        _sum_recent_counts(counts, "ad_id")
        .join(_sum_recent_counts(counts).select("step", global_rate), "step")
        .select(
            "ad_id", "step", _shrink_to_prior(F.col("overall")).alias("probability")
        )
    )
    return lookup(to_score, probabilities, ["ad_id", "step"])


def run_click_scoring(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append each impression's click probability to ``output/scores`` as soon as it arrives.

    Returns the scored impressions whose outcome is already known: whether the user clicked the
    ad within a minute. The model is stored in ``output/model``.
    """
    spark = records.sparkSession
    tracker = OutcomeTracker(
        spark, output, run, before=0, after=ATTRIBUTION_WINDOW, lateness=lateness
    )
    models = state_table(spark, f"{output}/model", _MODEL_SCHEMA)
    scores = VersionedTable(spark, f"{output}/scores", _SCORES_SCHEMA)

    def train_and_score(batch: DataFrame, batch_id: int) -> None:
        outcomes = tracker.add(batch, batch_id)
        model = models.write(
            batch_id, _update_model(models.read_latest(before=batch_id), outcomes)
        )
        scores.write(batch_id, _score_impressions(model, batch.filter("NOT is_click")))

    run_batches(parse_events_and_markers(records), train_and_score, output, run)
    labels = tracker.outcomes.read_all().selectExpr("seq", "clicks > 0 AS clicked")
    return (
        scores.read_all()
        .join(labels, "seq")
        .select("seq", "ad_id", "clicked", "probability")
    )


def online_click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return each impression with its outcome and its score on arrival."""
    replay = replay_logs(spark, data_dir, end=True)
    output = scratch_path(spark, "click-scores")
    return run_click_scoring(replay.stream(), output, replay.run, lateness=0)
