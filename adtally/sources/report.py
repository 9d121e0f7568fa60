"""Plain-text report with one line per rate, labeled by ad."""

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.rates import format_report_line


def write_report(rates: DataFrame, report_dir: str, mode: str = "error") -> None:
    """Write one text line per row of ``rates`` to ``report_dir``, in no particular order."""
    rates.select(format_report_line()).write.mode(mode).text(report_dir)


def print_report(spark: SparkSession, report_dir: str, max_lines: int = 1_000) -> None:
    """Print up to ``max_lines`` of a saved report, followed by its location if truncated."""
    lines = spark.read.text(report_dir).take(max_lines + 1)
    for line in lines[:max_lines]:
        print(line.value)
    if len(lines) > max_lines:
        print(f"... all lines are in {report_dir}")
