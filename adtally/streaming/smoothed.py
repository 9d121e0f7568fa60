"""Smoothed CTR job: match clicks to impressions by user and update the ad's CTR on every signal.

Keying state by ad would send all signals of the hottest ad through one task. Instead, each
micro-batch is smoothed by the batch operator, which splits hot keys, and resumes from a state
table with one row per ad. That table can also be queried for each ad's current CTR.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.functions.rates import smoothed_ctr
from adtally.inputs import load_topic_events, get_time_range
from adtally.operators.bloom import BloomSpec, match_with_bloom
from adtally.operators.events import TOPIC_ORDER, decode_records, kind_name
from adtally.operators.matching import to_signals
from adtally.operators.skew import may_be_skewed
from adtally.operators.smoothing import (
    AVERAGES,
    DEFAULT_ALPHA,
    validate_alpha,
    resume_averages,
    running_averages,
)
from adtally.sources.scratch import cached, materialize, scratch_path
from adtally.sources.topics import load_records
from adtally.sources.versioned import VersionedTable
from adtally.streaming.matching import SIGNALS_SCHEMA, match_batch, with_user_totals
from adtally.streaming.replay import Replay, replay_logs
from adtally.streaming.runner import Run, write_batch_report, run_batches, state_table

_AVERAGES_SCHEMA = "n BIGINT, click_ma DOUBLE, impression_ma DOUBLE, ctr DOUBLE"
_RATES_SCHEMA = f"{SIGNALS_SCHEMA}, ends_event BOOLEAN, {_AVERAGES_SCHEMA}"
_MATCHES_SCHEMA = (
    "kind STRING, seq BIGINT, ad_id STRING, ts TIMESTAMP, matched BOOLEAN, ctr DOUBLE"
)


def _averages_table(spark: SparkSession, output: str) -> VersionedTable:
    return state_table(spark, f"{output}/averages", f"ad_id STRING, {_AVERAGES_SCHEMA}")


def read_current_averages(spark: SparkSession, output: str) -> DataFrame:
    """Return each ad's signal count ``n``, moving averages and CTR as of the latest micro-batch."""
    return _averages_table(spark, output).read_latest()


class Smoother:
    """Updates the CTR series, moving average state and report from batches of matched events."""

    def __init__(self, spark: SparkSession, output: str, alpha: float, console: bool):
        self._output = output
        self._alpha = validate_alpha(alpha)
        self._console = console
        self._averages = _averages_table(spark, output)
        self.rates = VersionedTable(spark, f"{output}/rates", _RATES_SCHEMA)

    def add(self, matched: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the smoothed CTR after each signal in a batch."""
        signals = to_signals(matched.withColumn("last_signal", F.col("matched")))
        signals = signals.withColumn("ends_event", F.expr("clicked = last_signal"))
        batch_averages = running_averages(signals, self._alpha, TOPIC_ORDER)
        series = resume_averages(
            batch_averages, self._averages.read_latest(batch_id), self._alpha
        )
        rates = self.rates.write(
            batch_id, series.select("*", kind_name(), smoothed_ctr())
        )
        self._averages.upsert(batch_id, rates, key="ad_id", newest_by="n")
        write_batch_report(rates, self._output, batch_id, self._console)
        return rates

    def match_and_add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match a batch of ``with_user_totals`` output and pass the result to ``add``."""
        matched = match_batch(batch_df)
        # Cache only when hot key detection may run, as nothing else reads the matches twice.
        with cached(matched) if may_be_skewed(batch_df.sparkSession) else nullcontext():
            self.add(matched, batch_id)


def run_smoothed_ctr(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    alpha: float = DEFAULT_ALPHA,
    console: bool = False,
) -> DataFrame:
    """Write the CTR after each signal to ``output/rates`` and as text. User state never expires."""
    smoother = Smoother(records.sparkSession, output, alpha, console)
    stream = with_user_totals(decode_records(records))
    run_batches(
        stream, smoother.match_and_add, output, run, "update", self_contained=True
    )
    return smoother.rates.read_all().select(
        "kind", "seq", "clicked", "ad_id", "ts", "ctr"
    )


def smoothed_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the full smoothed CTR series."""
    replay = replay_logs(spark, data_dir)
    return run_smoothed_ctr(
        replay.stream(), scratch_path(spark, "smoothed-ctr"), replay.run
    )


def smoothed_ctr_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's final moving averages from a job restarted halfway through the logs."""
    records = load_records(spark, data_dir)
    in_first_half = F.col("ts") < timestamp_literal(
        (sum(get_time_range(records)) + 1) // 2
    )
    replay = Replay.of_topics(spark)
    output = scratch_path(spark, "smoothed-ctr")

    def run_job(new_records: DataFrame) -> DataFrame:
        replay.publish(new_records, batches=1)
        run_smoothed_ctr(replay.stream(), output, replay.run)
        return read_current_averages(spark, output)

    counts_at_stop = materialize(
        run_job(records.filter(in_first_half)).select("ad_id", "n"), "signals-at-stop"
    )
    return (
        run_job(records.filter(~in_first_half))
        .join(counts_at_stop.toDF("ad_id", "before"), "ad_id", "left")
        .selectExpr(
            "ad_id",
            "n AS signals",
            "zeroifnull(before) AS signals_before_stop",
            *AVERAGES,
        )
    )


def run_smoothed_ctr_with_bloom(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    alpha: float = DEFAULT_ALPHA,
    memory: BloomSpec = BloomSpec(),
    console: bool = False,
) -> DataFrame:
    """Like ``run_smoothed_ctr``, but match with a Bloom filter instead of per-user state.

    Returns every event with its ``matched`` flag and the CTR after its last signal, if any.
    """
    smoother = Smoother(records.sparkSession, output, alpha, console)
    matches_table = VersionedTable(
        records.sparkSession, f"{output}/matches", _MATCHES_SCHEMA
    )

    def process_batch(matched: DataFrame, batch_id: int) -> None:
        event_rates = smoother.add(matched, batch_id).filter("ends_event")
        unmatched_clicks = matched.filter("is_click AND NOT matched").select(
            "*", kind_name()
        )
        events = event_rates.withColumnRenamed("clicked", "matched")
        matches_table.write(
            batch_id, events.unionByName(unmatched_clicks, allowMissingColumns=True)
        )

    stream = match_with_bloom(decode_records(records), memory, TOPIC_ORDER)
    run_batches(stream, process_batch, output, run, self_contained=True)
    return matches_table.read_all()


def smoothed_ctr_bloom_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs through the Bloom filter job, sizing the filter for their users."""
    bloom_spec = BloomSpec().fitted_to(load_topic_events(spark, data_dir))
    replay = replay_logs(spark, data_dir)
    output = scratch_path(spark, "smoothed-ctr-bloom")
    return run_smoothed_ctr_with_bloom(
        replay.stream(), output, replay.run, memory=bloom_spec
    )
