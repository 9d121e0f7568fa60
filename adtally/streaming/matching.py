"""Streaming event matching by user, with exact, expiring or approximate state.

Exact matching uses a standard streaming aggregation in update mode. Spark's state store holds the
users, partial aggregation handles hot keys, and each micro-batch only updates its own users.
The aggregate rows are unioned with the events, and ``foreachBatch`` combines them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, to_micros, micros_between
from adtally.inputs import load_topic_events
from adtally.operators.bloom import BloomSpec, match_with_bloom
from adtally.operators.events import TOPIC_ORDER, decode_records, kind_name
from adtally.operators.matching import to_signals
from adtally.operators.timeline import Timeline, last_before, sum_before, sum_overall
from adtally.operators.windows import Windows
from adtally.sources.scratch import scratch_path
from adtally.sources.versioned import VersionedTable
from adtally.streaming.holdback import WatermarkStep, run_with_watermark
from adtally.streaming.replay import replay_logs
from adtally.streaming.runner import DEFAULT_LATENESS, Run, run_to_table

USER_TIMEOUT = MINUTE
# How often the expiring match finalizes records that are behind the watermark.
MATCH_WINDOWS = Windows(10, 10)
SIGNALS_SCHEMA = "kind STRING, seq BIGINT, clicked BOOLEAN, ad_id STRING, ts TIMESTAMP"


def with_user_totals(events: DataFrame) -> DataFrame:
    """Union an event stream with the running ``total`` of each batch's users, where it exceeds 1."""
    totals = (
        events.groupBy("user_id").agg(F.count("*").alias("total")).filter("total > 1")
    )
    placeholders = (
        "false AS is_event",
        "0L AS seq",
        "false AS is_click",
        "timestamp(0) AS ts",
    )
    flagged = events.withColumn("is_event", F.lit(True))
    return flagged.unionByName(
        totals.selectExpr("*", *placeholders), allowMissingColumns=True
    )


def match_batch(batch: DataFrame) -> DataFrame:
    """Return the events in a ``with_user_totals`` batch, flagging those of previously seen users.

    A user appeared in an earlier batch if their total exceeds their event count in this one.
    """
    return (
        Timeline.of(batch, ["user_id"], ["is_event", *TOPIC_ORDER])
        .annotate(
            in_this_batch=sum_before(F.expr("int(is_event)")),
            in_earlier_batches=sum_overall(F.expr("nvl(total, -1)")),
        )
        .filter("is_event")
        .withColumn("matched", F.greatest("in_this_batch", "in_earlier_batches") > 0)
        .select("seq", "ad_id", "is_click", "ts", "matched")
    )


def run_expiring_match(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    timeout: int = USER_TIMEOUT,
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append seen-before signals to ``output/signals``, expiring users idle for ``timeout``.

    Idle time is measured in event time, and a record is finalized once both topics are
    ``lateness`` seconds past it. A record that arrives after that is matched against the users
    still in state, and is also written to ``output/late``.
    """
    table = VersionedTable(records.sparkSession, f"{output}/signals", SIGNALS_SCHEMA)

    def write_signals(step: WatermarkStep) -> None:
        within_timeout = micros_between("previous", "ts") < to_micros(timeout)
        matched = (
            Timeline.of(step.held, ["user_id"], TOPIC_ORDER)
            .annotate(previous=last_before("ts"))
            .filter(step.covers("due"))
            .withColumn("matched", within_timeout.eqNullSafe(True))
        )
        table.write(step.batch_id, to_signals(matched).select("*", kind_name()))

    run_with_watermark(
        records,
        output,
        run,
        lateness,
        steps=MATCH_WINDOWS,
        memory=timeout,
        condense=lambda events: events,
        settle=write_signals,
    )
    return table.read_all()


def stream_match_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return their signals, using a 60-second user idle timeout."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_expiring_match(
        replay.stream(), scratch_path(spark, "expiring-match"), replay.run
    )


def run_rotating_match(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    bloom_spec: BloomSpec = BloomSpec(rotation=MINUTE),
) -> DataFrame:
    """Append every event to ``output/matches``, flagged if a rotating Bloom filter has its user."""
    matched = match_with_bloom(decode_records(records), bloom_spec, TOPIC_ORDER)
    flagged = matched.select(kind_name(), "seq", "ad_id", "ts", "matched")
    return run_to_table(flagged, output, "matches", run)


def stream_match_rotating_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs, matching against users seen in the current or previous minute."""
    bloom_spec = BloomSpec(rotation=MINUTE).fitted_to(
        load_topic_events(spark, data_dir)
    )
    replay = replay_logs(spark, data_dir)
    output = scratch_path(spark, "rotating-match")
    return run_rotating_match(replay.stream(), output, replay.run, bloom_spec)
