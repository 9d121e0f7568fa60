"""Per-ad audience aggregations. A *viewer* had an impression; a *clicker* is a viewer who clicked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.rates import event_count_aggs

# A HyperLogLog sketch has at most 2 ** 14 registers (16 KB), for a standard error of 0.8%.
SKETCH_PRECISION = 14


def viewer_counts(events: DataFrame) -> DataFrame:
    """Count ``impressions`` and ``clicks`` for each user and ad with at least one impression."""
    deduplicated = events.drop("ts").distinct()
    return (
        deduplicated.groupBy("user_id", "ad_id")
        .agg(*event_count_aggs())
        .filter("impressions > 0")
    )


def count_audiences(events: DataFrame) -> DataFrame:
    """Return exact distinct counts of ``viewers`` and ``clickers`` per ad."""
    return (
        events.groupBy("user_id", "ad_id")
        .agg(
            F.expr("bool_or(NOT is_click) AS viewed"),
            F.bool_or("is_click").alias("clicked"),
        )
        .filter("viewed")
        .groupBy("ad_id")
        .agg(F.count("*").alias("viewers"), F.count_if("clicked").alias("clickers"))
    )


def user_sketch(only: Column | None = None) -> Column:
    """Aggregate users into a mergeable HyperLogLog sketch, optionally filtering rows by ``only``."""
    # Hash the id first, because the sketch ignores empty strings.
    user_hash = F.xxhash64("user_id")
    return F.hll_sketch_agg(
        user_hash if only is None else F.when(only, user_hash), SKETCH_PRECISION
    )
