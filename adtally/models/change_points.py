"""Detect change points in each ad's click-through rate (CTR) using binary segmentation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, period_number
from adtally.inputs import load_signals
from adtally.operators.events import deduplicate_signals

# A split must increase the binomial log-likelihood by more than this.
MIN_GAIN = 6.0
# Gains within this tolerance of the maximum are treated as ties, and the earliest split is chosen.
GAIN_TOLERANCE = 1e-6

_SEGMENTS_SCHEMA = (
    "ad_id STRING, first BIGINT, last BIGINT, impressions BIGINT, matches BIGINT"
)


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Return the maximum binomial log-likelihood of ``(impressions, matches)`` on the last axis."""
    proportions = counts / counts.sum(axis=-1, keepdims=True)
    return (counts * np.log(np.where(counts > 0, proportions, 1))).sum(axis=-1)


def _find_segment_boundaries(cumsum: np.ndarray, min_gain: float) -> np.ndarray:
    """Return segment boundaries as indices into cumulative counts whose first row is all zeros."""
    boundaries = [0, len(cumsum) - 1]
    pending_segments = [tuple(boundaries)]
    while pending_segments:
        start, end = pending_segments.pop()
        total = cumsum[end] - cumsum[start]
        left = cumsum[start + 1 : end] - cumsum[start]
        gains = (
            _log_likelihood(left)
            + _log_likelihood(total - left)
            - _log_likelihood(total)
        )
        if len(gains) and gains.max() > min_gain:
            split = start + 1 + int(np.argmax(gains >= gains.max() - GAIN_TOLERANCE))
            boundaries.append(split)
            pending_segments += [(start, split), (split, end)]
    return np.sort(boundaries)


def find_stable_periods(signals: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Segment each ad's signals into periods with a stable ratio of matches to impressions.

    Signals are pre-aggregated by minute, so group size is bounded by the time range, even for
    high-volume ads.
    """

    def segment_ad(minute_counts: pd.DataFrame) -> pd.DataFrame:
        minute_counts = minute_counts.sort_values("minute")
        cumsum = np.vstack(
            [
                [0, 0],
                minute_counts[["impressions", "matches"]].to_numpy().cumsum(axis=0),
            ]
        )
        boundaries = _find_segment_boundaries(cumsum, min_gain)
        counts = np.diff(cumsum[boundaries], axis=0)
        minutes = minute_counts["minute"].to_numpy()
        return pd.DataFrame(
            {
                "ad_id": minute_counts["ad_id"].iloc[0],
                "first": minutes[boundaries[:-1]],
                "last": minutes[boundaries[1:] - 1],
                "impressions": counts[:, 0],
                "matches": counts[:, 1],
            }
        )

    return (
        deduplicate_signals(signals)
        .groupBy("ad_id", period_number("ts", MINUTE).alias("minute"))
        .agg(
            F.expr("count_if(NOT clicked) AS impressions"),
            F.count_if("clicked").alias("matches"),
        )
        .groupBy("ad_id")
        .applyInPandas(segment_ad, _SEGMENTS_SCHEMA)
        .selectExpr(
            "ad_id",
            f"timestamp_seconds(first * {MINUTE}) AS first_minute",
            f"timestamp_seconds(last * {MINUTE}) AS last_minute",
            "impressions",
            "matches",
            "try_divide(matches, impressions) AS ctr",
        )
    )


def ctr_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of stable CTR in the stored signals."""
    return find_stable_periods(load_signals(spark, data_dir))
