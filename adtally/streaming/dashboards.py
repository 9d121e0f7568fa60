"""Streaming dashboard tables: current CTR, leaderboards, campaign CTR and distinct users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, timestamp_literal
from adtally.functions.rates import count_ctr, sum_aggs
from adtally.operators.audience import user_sketch
from adtally.operators.windows import Windows, compute_ctr
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import AD_CATALOG
from adtally.sources.versioned import VersionedTable
from adtally.streaming.holdback import WatermarkStep, run_windowed_aggregation
from adtally.streaming.replay import replay_logs
from adtally.streaming.runner import DEFAULT_LATENESS, Run, state_table

LEADERBOARD_PLACES = 3
# Below this many impressions in a window, a high CTR is mostly noise.
LEADERBOARD_MIN_IMPRESSIONS = 10

_COUNTS = ("impressions", "clicks")
_CURRENT_SCHEMA = (
    "ad_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "impressions BIGINT, clicks BIGINT, ctr DOUBLE, stale BOOLEAN"
)
_LEADERS_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, place INT, ad_id STRING, "
    "impressions BIGINT, clicks BIGINT, ctr DOUBLE"
)
_CAMPAIGN_SCHEMA = (
    "campaign_id BIGINT, minute_start TIMESTAMP, impressions BIGINT, clicks BIGINT, "
    "impressions_to_date BIGINT, clicks_to_date BIGINT"
)
_USERS_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ad_id STRING, "
    "impressions BIGINT, viewers BIGINT, clickers BIGINT, user_ctr DOUBLE"
)


def _current_rates_table(spark: SparkSession, output: str) -> VersionedTable:
    return state_table(spark, f"{output}/current", _CURRENT_SCHEMA)


def read_current_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read a job's serving table as of its latest micro-batch. The job may still be running."""
    return _current_rates_table(spark, output).read_latest()


def run_current_rates(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    windows: Windows = Windows(),
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Upsert each ad's latest closed window with impressions into ``output/current``.

    The row is marked ``stale`` when a later window closes with no impressions for the ad.
    """
    table = _current_rates_table(records.sparkSession, output)
    window_struct = F.struct("window_start", "window_end", *_COUNTS, "ctr")

    def upsert(closed_windows: DataFrame, step: WatermarkStep) -> None:
        existing = table.read_latest(before=step.batch_id).drop("stale")
        current = (
            existing.unionByName(compute_ctr(closed_windows))
            .groupBy("ad_id")
            .agg(F.max(window_struct).alias("shown"))
            .select("ad_id", "shown.*")
            .withColumn("stale", F.col("window_end") < timestamp_literal(step.until))
        )
        table.write(step.batch_id, current)

    run_windowed_aggregation(records, output, run, lateness, windows, upsert)
    return read_current_rates(records.sparkSession, output)


def current_ctr_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the serving table as of the last record."""
    replay = replay_logs(spark, data_dir)
    output = scratch_path(spark, "current-ctr")
    return run_current_rates(replay.stream(), output, replay.run, lateness=0)


def run_leaderboard(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    windows: Windows = Windows(),
    lateness: float = DEFAULT_LATENESS,
    places: int = LEADERBOARD_PLACES,
) -> DataFrame:
    """Append the top ``places`` ads by CTR in each closed window to ``output/leaders``."""
    table = VersionedTable(records.sparkSession, f"{output}/leaders", _LEADERS_SCHEMA)
    rank_spec = Window.partitionBy("window_start")
    rank_spec = rank_spec.orderBy(F.desc("ctr"), F.desc("impressions"), "ad_id")

    # A window closes for all ads in the same batch. Spark takes each task's top N before shuffling.
    def write_top_ads(closed_windows: DataFrame, step: WatermarkStep) -> None:
        rates = compute_ctr(closed_windows).filter(
            F.col("impressions") >= LEADERBOARD_MIN_IMPRESSIONS
        )
        ranked = rates.withColumn("place", F.row_number().over(rank_spec))
        table.write(step.batch_id, ranked.filter(F.col("place") <= places))

    run_windowed_aggregation(records, output, run, lateness, windows, write_top_ads)
    return table.read_all()


def stream_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the top three ads by CTR in each sliding window."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_leaderboard(replay.stream(), scratch_path(spark, "top-ads"), replay.run)


def run_campaign_rates(
    records: DataFrame,
    catalog: DataFrame,
    output: str,
    run: Run = Run(),
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append counts and running totals per campaign and closed minute to ``output/minutes``.

    Ads that have no campaign or are not in the catalog are grouped under a null ``campaign_id``.
    """
    minutes_table = VersionedTable(
        records.sparkSession, f"{output}/minutes", _CAMPAIGN_SCHEMA
    )
    latest_table = state_table(
        records.sparkSession, f"{output}/latest", _CAMPAIGN_SCHEMA
    )
    cumulative_spec = Window.partitionBy("campaign_id").orderBy(
        F.asc_nulls_first("minute_start")
    )

    def write_totals(closed_windows: DataFrame, step: WatermarkStep) -> None:
        previous_totals = latest_table.read_latest(before=step.batch_id).selectExpr(
            "campaign_id",
            "impressions_to_date AS impressions",
            "clicks_to_date AS clicks",
        )
        running_totals = (
            closed_windows.join(catalog, "ad_id", "left")
            .groupBy("campaign_id", F.col("window_start").alias("minute_start"))
            .agg(*sum_aggs(*_COUNTS))
            .unionByName(previous_totals, allowMissingColumns=True)
            .withColumns(
                {
                    f"{name}_to_date": F.sum(name).over(cumulative_spec)
                    for name in _COUNTS
                }
            )
            .filter("minute_start IS NOT NULL")
        )
        written = minutes_table.write(step.batch_id, running_totals)
        latest_table.upsert(
            step.batch_id, written, key="campaign_id", newest_by="minute_start"
        )

    run_windowed_aggregation(
        records, output, run, lateness, Windows(MINUTE, MINUTE), write_totals
    )
    ctr_to_date = F.try_divide("clicks_to_date", "impressions_to_date").alias(
        "ctr_to_date"
    )
    return minutes_table.read_all().select(
        "campaign_id", "minute_start", *_COUNTS, count_ctr(), ctr_to_date
    )


def stream_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return each campaign's per-minute and cumulative CTR."""
    replay = replay_logs(spark, data_dir, end=True)
    output = scratch_path(spark, "campaigns")
    return run_campaign_rates(
        replay.stream(), AD_CATALOG.load(spark, data_dir), output, replay.run
    )


def run_user_rates(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    windows: Windows = Windows(),
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append approximate user CTR (distinct clickers / viewers) per window to ``output/windows``.

    Duplicates and double clicks can't inflate this rate. State holds HLL sketches, not user IDs.
    """
    is_click = F.col("is_click")
    sketch_cols = ("viewers", "clickers")
    pane_aggs = [
        F.count_if(~is_click).alias("impressions"),
        user_sketch(only=~is_click).alias("viewers"),
        user_sketch(only=is_click).alias("clickers"),
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_cols
    ]
    table = VersionedTable(records.sparkSession, f"{output}/windows", _USERS_SCHEMA)

    def publish(closed_windows: DataFrame, step: WatermarkStep) -> None:
        rates = closed_windows.withColumn(
            "user_ctr", F.try_divide("clickers", "viewers")
        )
        table.write(step.batch_id, rates.filter("impressions > 0"))

    window_aggs = [*sum_aggs("impressions"), *estimates]
    run_windowed_aggregation(
        records, output, run, lateness, windows, publish, pane_aggs, window_aggs
    )
    return table.read_all()


def stream_approx_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and estimate distinct viewers and clickers per sliding window."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_user_rates(replay.stream(), scratch_path(spark, "user-ctr"), replay.run)
