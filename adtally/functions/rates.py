"""Expressions for counting impressions and clicks and computing click-through rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the line that streaming jobs print for each ad and its CTR.
REPORT_LINE = "Ad: %s Clickthrough: %s"


def event_count_aggs() -> list[Column]:
    """Return aggregate expressions that count events as ``impressions`` and ``clicks``."""
    is_click = F.col("is_click")
    return [
        F.count_if(~is_click).alias("impressions"),
        F.count_if(is_click).alias("clicks"),
    ]


def sum_aggs(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum each column, preserving its name."""
    return [F.sum(column).alias(column) for column in columns]


def count_ctr() -> Column:
    """``clicks / impressions`` as ``ctr``: null without impressions, and not capped at 1."""
    return F.try_divide("clicks", "impressions").alias("ctr")


def smoothed_ctr() -> Column:
    """Return ``click_ma / impression_ma`` as ``ctr``; null when ``impression_ma`` is 0."""
    return F.try_divide("click_ma", "impression_ma").alias("ctr")


def format_report_line(
    ad_id: Column | str = "ad_id", ctr: Column | str = "ctr"
) -> Column:
    """Format an ad ID and its CTR as one line of the text report."""
    return F.format_string(REPORT_LINE, ad_id, ctr).alias("line")
