"""Commands that run a streaming job."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from adtally.cli.options import CommandRegistry
from adtally.operators.bloom import BloomSpec
from adtally.operators.events import handle_malformed
from adtally.operators.windows import Windows
from adtally.sources.tables import (
    AD_CATALOG,
    AD_EVENTS,
    AD_SIGNALS,
    STORED_RECORD_BYTES,
)
from adtally.sources.topics import stream_folders, stream_kafka
from adtally.streaming import (
    alerts,
    cleaning,
    dashboards,
    matching,
    outcomes,
    pace,
    prediction,
    sessions,
    smoothed,
    ticks,
    transport,
    windowed,
)
from adtally.streaming.runner import Run

COMMANDS = CommandRegistry()

_RUN_OPTIONS = ("output", "run-seconds", "trigger", "drain", "partitions")
_TOPIC_OPTIONS = ("kafka", "impressions", "clicks", "from-latest", "batch-mb", "strict")
_TOPIC_JOB_OPTIONS = (*_TOPIC_OPTIONS, "wall-clock", *_RUN_OPTIONS)
_CLOCKED_JOB_OPTIONS = (*_TOPIC_JOB_OPTIONS, "lateness", "topic-patience", "heartbeat")
_WINDOW_JOB_OPTIONS = (*_CLOCKED_JOB_OPTIONS, "window", "slide")


def _build_run_config(args: Namespace) -> Run:
    return Run(
        args.run_seconds or None, args.trigger, args.drain, args.partitions or None
    )


def _estimate_max_batch_records(args: Namespace) -> int:
    """Estimate the maximum number of records per micro-batch across both topics."""
    return 2 * (args.batch_mb << 20) // STORED_RECORD_BYTES


def _build_windows(args: Namespace) -> Windows:
    return Windows(args.window, args.slide)


def _read_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        records = stream_kafka(
            spark,
            args.kafka,
            maxOffsetsPerTrigger=str(_estimate_max_batch_records(args)),
        )
    elif args.impressions and args.clicks:
        bookmark_dir = f"{args.output}/bookmarks" if args.from_latest else None
        paths = (args.impressions, args.clicks, bookmark_dir)
        records = stream_folders(spark, *paths, max_bytes=args.batch_mb << 20)
    else:
        raise SystemExit("give either --kafka, or both --impressions and --clicks")
    return handle_malformed(records, "fail" if args.strict else "keep")


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    records = _read_topics(spark, args)
    return windowed.with_processing_time(records) if args.wall_clock else records


def _build_topic_job_args(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, str, Run]:
    return _read_records(spark, args), args.output, _build_run_config(args)


def _build_clocked_job_kwargs(spark: SparkSession, args: Namespace) -> dict:
    """Build the keyword arguments for a job driven by the topics' watermark."""
    records = _read_records(spark, args)
    if (args.wall_clock or args.heartbeat) and not args.drain:
        records = windowed.with_heartbeat(records)
    run_config = replace(_build_run_config(args), topic_patience=args.topic_patience)
    lateness = 0 if args.wall_clock else args.lateness
    return {
        "records": records,
        "output": args.output,
        "run": run_config,
        "lateness": lateness,
    }


def _build_window_job_kwargs(spark: SparkSession, args: Namespace) -> dict:
    return {**_build_clocked_job_kwargs(spark, args), "windows": _build_windows(args)}


@COMMANDS.add(*_WINDOW_JOB_OPTIONS, "console")
def _windowed_ctr(spark: SparkSession, args: Namespace) -> None:
    """Report each ad's CTR over sliding windows."""
    windowed.run_windowed_ctr(
        **_build_window_job_kwargs(spark, args), console=args.console
    )


@COMMANDS.add(*_WINDOW_JOB_OPTIONS)
def _clock_report(spark: SparkSession, args: Namespace) -> None:
    """Report traffic, active ads and stale ads at every clock tick."""
    ticks.run_clock_report(**_build_window_job_kwargs(spark, args))


@COMMANDS.add(*_TOPIC_OPTIONS, *_RUN_OPTIONS, "alpha")
def _smoothed_pace(spark: SparkSession, args: Namespace) -> None:
    """Update smoothed CTRs and log each micro-batch's input volume and latency."""
    pace.run_smoothing_with_metrics(
        _read_topics(spark, args), args.output, _build_run_config(args), args.alpha
    )


@COMMANDS.add(*_TOPIC_JOB_OPTIONS, "alpha", "console")
def _smoothed_ctr(spark: SparkSession, args: Namespace) -> None:
    """Match events by user and report each ad's smoothed CTR."""
    smoothed.run_smoothed_ctr(
        *_build_topic_job_args(spark, args), args.alpha, args.console
    )


@COMMANDS.add(*_TOPIC_JOB_OPTIONS, "alpha", "capacity", "error-rate", "console")
def _smoothed_ctr_bloom(spark: SparkSession, args: Namespace) -> None:
    """Report smoothed CTR, tracking seen users in a Bloom filter."""
    bloom_spec = BloomSpec(args.capacity, args.error_rate).spread_for(
        _estimate_max_batch_records(args)
    )
    smoothed.run_smoothed_ctr_with_bloom(
        *_build_topic_job_args(spark, args), args.alpha, bloom_spec, args.console
    )


@COMMANDS.add(*_WINDOW_JOB_OPTIONS)
def _current_ctr(spark: SparkSession, args: Namespace) -> None:
    """Maintain a serving table of each ad's latest windowed CTR."""
    dashboards.run_current_rates(**_build_window_job_kwargs(spark, args))


@COMMANDS.add(*_WINDOW_JOB_OPTIONS)
def _top_ads(spark: SparkSession, args: Namespace) -> None:
    """List the top ads by CTR in each window."""
    dashboards.run_leaderboard(**_build_window_job_kwargs(spark, args))


@COMMANDS.add(*_WINDOW_JOB_OPTIONS)
def _user_ctr(spark: SparkSession, args: Namespace) -> None:
    """Estimate the ratio of distinct clickers to distinct viewers in each window."""
    dashboards.run_user_rates(**_build_window_job_kwargs(spark, args))


@COMMANDS.add(*_CLOCKED_JOB_OPTIONS, "catalog")
def _campaign_ctr(spark: SparkSession, args: Namespace) -> None:
    """Report per-minute and cumulative CTR for each campaign."""
    catalog = AD_CATALOG.read(spark, args.catalog)
    dashboards.run_campaign_rates(
        **_build_clocked_job_kwargs(spark, args), catalog=catalog
    )


@COMMANDS.add(*_CLOCKED_JOB_OPTIONS)
def _dedup_ctr(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate redelivered records and report per-minute CTR."""
    cleaning.run_deduplicated_ctr(**_build_clocked_job_kwargs(spark, args))


@COMMANDS.add(*_CLOCKED_JOB_OPTIONS)
def _outcomes(spark: SparkSession, args: Namespace) -> None:
    """Write each impression with the matching clicks close to it in time."""
    outcomes.run_impression_outcomes(**_build_clocked_job_kwargs(spark, args))


@COMMANDS.add(*_CLOCKED_JOB_OPTIONS)
def _score_clicks(spark: SparkSession, args: Namespace) -> None:
    """Score impressions with a click model that is trained online."""
    prediction.run_click_scoring(**_build_clocked_job_kwargs(spark, args))


@COMMANDS.add(*_CLOCKED_JOB_OPTIONS, "timeout")
def _match_expiring(spark: SparkSession, args: Namespace) -> None:
    """Write match signals, expiring the state of idle users."""
    matching.run_expiring_match(
        **_build_clocked_job_kwargs(spark, args), timeout=args.timeout
    )


@COMMANDS.add(*_TOPIC_JOB_OPTIONS, "timeout", "capacity", "error-rate")
def _match_rotating(spark: SparkSession, args: Namespace) -> None:
    """Flag events from recently seen users using rotating Bloom filters."""
    bloom_spec = BloomSpec(args.capacity, args.error_rate, rotation=args.timeout)
    matching.run_rotating_match(
        *_build_topic_job_args(spark, args),
        bloom_spec.spread_for(_estimate_max_batch_records(args)),
    )


@COMMANDS.add(*_TOPIC_JOB_OPTIONS)
def _silent_ads(spark: SparkSession, args: Namespace) -> None:
    """Track ads that stop getting impressions."""
    alerts.run_silence_watch(*_build_topic_job_args(spark, args))


@COMMANDS.add(*_TOPIC_JOB_OPTIONS)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest both topics into a table of decoded events."""
    transport.run_landing(*_build_topic_job_args(spark, args))


@COMMANDS.add("history", "kafka", *_RUN_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each event to the topic for its event type."""
    history = AD_EVENTS.stream(spark, args.history)
    if args.kafka:
        transport.run_kafka_publisher(
            history, args.output, args.kafka, _build_run_config(args)
        )
    else:
        transport.run_publisher(history, args.output, _build_run_config(args))


@COMMANDS.add("history", *_RUN_OPTIONS, "window", "slide", "lateness")
def _event_time_ctr(spark: SparkSession, args: Namespace) -> None:
    """Report windowed CTR by device event time, allowing for late events."""
    history = AD_EVENTS.stream(spark, args.history)
    run_config = _build_run_config(args)
    cleaning.run_event_time_ctr(
        history, args.output, run_config, _build_windows(args), lateness=args.lateness
    )


@COMMANDS.add("history", *_RUN_OPTIONS, "lateness")
def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each user's events into sessions."""
    history = AD_EVENTS.stream(spark, args.history)
    sessions.run_sessions(
        history, args.output, _build_run_config(args), lateness=args.lateness
    )


@COMMANDS.add("signals", *_RUN_OPTIONS, "alpha")
def _ctr_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert when an ad's smoothed CTR drops sharply or recovers."""
    signals = AD_SIGNALS.stream(spark, args.signals)
    alerts.run_rate_alerts(signals, args.output, _build_run_config(args), args.alpha)
