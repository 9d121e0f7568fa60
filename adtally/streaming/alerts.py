"""Streaming alerts for ads with a low CTR or a gap in impressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, period_number, seconds_between
from adtally.functions.rates import smoothed_ctr
from adtally.operators.events import HISTORY_ORDER, decode_records
from adtally.operators.skew import lookup
from adtally.operators.smoothing import (
    DEFAULT_ALPHA,
    validate_alpha,
    resume_averages,
    running_averages,
)
from adtally.operators.timeline import Timeline, first_after, last_before
from adtally.sources.scratch import cached, scratch_path
from adtally.sources.tables import AD_SIGNALS, IMPRESSION_LOG
from adtally.sources.topics import IMPRESSIONS_TOPIC
from adtally.sources.versioned import VersionedTable
from adtally.streaming.replay import Replay
from adtally.streaming.runner import Run, run_batches, state_table

SILENCE_SECONDS = MINUTE

_ALERTS_SCHEMA = (
    "seq BIGINT, clicked BOOLEAN, ad_id STRING, ts TIMESTAMP, alert STRING, ctr DOUBLE"
)
_HEALTH_SCHEMA = (
    f"{AD_SIGNALS.schema}, n BIGINT, click_ma DOUBLE, impression_ma DOUBLE, low BOOLEAN"
)
_SILENCES_SCHEMA = (
    "ad_id STRING, silent_from TIMESTAMP, resumed_at TIMESTAMP, silent_seconds DOUBLE"
)


@dataclass(frozen=True)
class AlertRule:
    """CTR thresholds for raising and clearing an alert, with hysteresis to prevent flapping."""

    low_below: float = 0.1
    recovered_above: float = 0.15
    # Minimum number of signals required to evaluate an ad's CTR.
    min_signals: int = 30

    def __post_init__(self) -> None:
        if self.low_below > self.recovered_above:
            raise ValueError("an ad can't recover at a rate that makes it low")


def _detect_alert_transitions(
    rates: DataFrame, prev_state: DataFrame, rule: AlertRule
) -> DataFrame:
    """Return signals that trigger an ``alert`` and each ad's last signal, with the updated state.

    A CTR outside the hysteresis band determines the state regardless of its previous value, so
    the state after a signal is set by the most recent such CTR.
    """
    ctr = F.when(F.col("n") >= rule.min_signals, F.col("ctr"))
    is_low = F.when(ctr < rule.low_below, True).when(ctr > rule.recovered_above, False)
    timeline = Timeline.of(rates, ["ad_id"], ["n"])
    annotated = timeline.annotate(
        last_verdict=last_before(is_low), next_n=first_after("n")
    )
    return (
        lookup(annotated, prev_state.select("ad_id", "low"), ["ad_id"])
        .withColumn("was_low", F.expr("coalesce(last_verdict, low, false)"))
        .withColumn("low", F.coalesce(is_low, "was_low"))
        .withColumn(
            "alert", F.expr("IF(low = was_low, NULL, IF(low, 'low', 'recovered'))")
        )
        .filter("alert IS NOT NULL OR next_n IS NULL")
    )


def run_rate_alerts(
    signals: DataFrame,
    output: str,
    run: Run = Run(),
    alpha: float = DEFAULT_ALPHA,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Append to ``output/alerts`` when an ad's smoothed CTR becomes ``low`` or has ``recovered``.

    ``signals`` must be a time-ordered stream and may contain duplicates.
    """
    validate_alpha(alpha)
    alerts = VersionedTable(signals.sparkSession, f"{output}/alerts", _ALERTS_SCHEMA)
    health = state_table(signals.sparkSession, f"{output}/health", _HEALTH_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state = health.read_latest(before=batch_id)
        # Input is time-ordered, so only an ad's last signal can have duplicates in a later batch.
        new_signals = batch.join(prev_state, ["seq", "clicked"], "left_anti")
        averages = resume_averages(
            running_averages(new_signals, alpha), prev_state, alpha
        )
        with (
            cached(averages.select("*", smoothed_ctr())) as rates,
            cached(_detect_alert_transitions(rates, prev_state, rule)) as state_updates,
        ):
            alerts.write(batch_id, state_updates.filter("alert IS NOT NULL"))
            health.upsert(batch_id, state_updates, key="ad_id", newest_by="n")

    run_batches(signals, process_batch, output, run)
    return alerts.read_all()


def stream_ctr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored signals and return the CTR alerts they raise and clear."""
    replay = Replay(spark, AD_SIGNALS, [*HISTORY_ORDER, "clicked"])
    replay.publish(AD_SIGNALS.load(spark, data_dir))
    return run_rate_alerts(
        replay.stream(), scratch_path(spark, "ctr-alerts"), replay.run
    )


def _get_silence_tables(
    spark: SparkSession, output: str
) -> tuple[VersionedTable, VersionedTable]:
    closed_gaps = VersionedTable(spark, f"{output}/ended", _SILENCES_SCHEMA)
    return closed_gaps, state_table(
        spark, f"{output}/last_shown", "ad_id STRING, last TIMESTAMP"
    )


def read_silences(
    spark: SparkSession,
    output: str,
    longer_than: int = SILENCE_SECONDS,
    now: Column | None = None,
) -> DataFrame:
    """Read a job's impression gaps. Open gaps have no ``resumed_at`` and are measured to ``now``.

    ``now`` defaults to the latest impression time. Pass the current time to also detect a full
    outage.
    """
    closed_gaps, last_shown = _get_silence_tables(spark, output)
    # Read both tables as of the last batch committed to last_shown, which is written second.
    next_batch_id = max(last_shown.versions(), default=-1) + 1
    ads = last_shown.read_latest(before=next_batch_id)
    duration = seconds_between(
        "last", ads.agg(F.max("last")).scalar() if now is None else now
    )
    gaps = ads.withColumn("silent_seconds", duration).withColumnRenamed(
        "last", "silent_from"
    )
    open_gaps = gaps.filter(F.col("silent_seconds") > longer_than)
    return closed_gaps.read_all(before=next_batch_id).unionByName(
        open_gaps, allowMissingColumns=True
    )


def run_silence_watch(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    longer_than: int = SILENCE_SECONDS,
) -> DataFrame:
    """Track per-ad impression gaps exceeding ``longer_than`` seconds; see ``read_silences``."""
    closed_gaps, last_shown = _get_silence_tables(records.sparkSession, output)
    preceding = Window.partitionBy("ad_id").orderBy(F.asc_nulls_first("first"))
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # No gap within a period can exceed the threshold, so its first and last impression suffice.
        spans = batch.groupBy(
            "ad_id", period_number("ts", longer_than).alias("period")
        ).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        gaps = (
            spans.unionByName(
                last_shown.read_latest(before=batch_id), allowMissingColumns=True
            )
            .withColumns(
                {
                    "silent_from": F.max("last").over(preceding),
                    "resumed_at": F.col("first"),
                }
            )
            .withColumn("silent_seconds", seconds_between("silent_from", "resumed_at"))
        )
        closed_gaps.write(batch_id, gaps.filter(F.col("silent_seconds") > longer_than))
        last_shown.upsert(batch_id, spans, key="ad_id", newest_by="last")

    impressions = decode_records(records).filter("NOT is_click").select("ad_id", "ts")
    run_batches(impressions, process_batch, output, run)
    return read_silences(records.sparkSession, output, longer_than)


def stream_silent_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log and return every per-ad impression gap longer than one minute."""
    impressions = IMPRESSION_LOG.load(spark, data_dir).withColumn(
        "topic", F.lit(IMPRESSIONS_TOPIC)
    )
    replay = Replay.of_topics(spark).publish(impressions)
    return run_silence_watch(
        replay.stream(), scratch_path(spark, "silent-ads"), replay.run
    )
