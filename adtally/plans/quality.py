"""Data quality checks for wire records and the event history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.rates import sum_aggs
from adtally.functions.wire import (
    extract_ad_id,
    has_more_fields,
    is_malformed,
    extract_user_id,
)
from adtally.operators.events import MalformedPolicy, handle_malformed, has_known_kind
from adtally.sources.tables import AD_CATALOG, AD_EVENTS, CLICK_LOG, IMPRESSION_LOG
from adtally.sources.topics import load_records


def _first_validation_error(payload: Column) -> Column:
    return (
        F.when(payload.isNull(), "null_payload")
        .when(is_malformed(payload), "no_ad")
        .when(~F.is_valid_utf8(payload.cast("string")), "invalid_utf8")
        .when(extract_ad_id(payload) == "", "empty_ad")
        .when(extract_user_id(payload) == "", "empty_user")
        .when(has_more_fields(payload, than=2), "extra_fields")
    )


def find_invalid_records(
    records: DataFrame, on_malformed: MalformedPolicy = "keep"
) -> DataFrame:
    """Return each invalid wire record with its most severe error and any parseable fields.

    Only ``malformed`` records are excluded from the CTR jobs; the other errors are warnings. Pass
    ``"drop"`` to list just the warnings, or ``"fail"`` to raise an error on malformed records.
    """
    payload = F.col("payload")
    return (
        handle_malformed(records, on_malformed)
        .select(
            "topic",
            "seq",
            _first_validation_error(payload).alias("fault"),
            is_malformed(payload).alias("malformed"),
            extract_user_id(payload).alias("user_id"),
            extract_ad_id(payload).alias("ad_id"),
            F.length(payload).alias("n_bytes"),
        )
        .filter("fault IS NOT NULL")
    )


def wire_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invalid records in the impression and click logs."""
    for log in (IMPRESSION_LOG, CLICK_LOG):
        log.check(spark, log.path_in(data_dir))
    return find_invalid_records(load_records(spark, data_dir))


def audit_event_quality(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count duplicates, null fields, unknown ads or kinds and future timestamps by arrival date."""
    checks = {
        "null_user": F.isnull("user_id"),
        "null_ad": F.isnull("ad_id"),
        "null_ts": F.isnull("ts"),
        "bad_kind": ~has_known_kind(),
        "future_ts": F.col("ts") > F.col("arrived_at"),
    }
    delivery_counts = (
        history.withColumns({"arrival_date": utc_date("arrived_at"), **checks})
        .groupBy("seq", "arrival_date", "ad_id", *checks)
        .count()
    )
    daily_ad_counts = delivery_counts.groupBy("arrival_date", "ad_id").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        *(F.expr(f"sum(IF({name}, count, 0)) AS {name}") for name in checks),
    )
    # Join the catalog after aggregating, when even a high-volume ad has only one row per day.
    return (
        daily_ad_counts.join(
            catalog.selectExpr("ad_id", "true AS listed"), "ad_id", "left"
        )
        .withColumn("unknown_ad", F.expr("IF(listed, 0, n_rows - null_ad)"))
        .groupBy("arrival_date")
        .agg(*sum_aggs("n_rows", "repeated_rows", *checks, "unknown_ad"))
    )


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily data quality audit on the event history."""
    AD_EVENTS.check(spark, AD_EVENTS.path_in(data_dir))
    return audit_event_quality(
        AD_EVENTS.load(spark, data_dir), AD_CATALOG.load(spark, data_dir)
    )
