import pytest
from pyspark.sql import functions as F

from adtally.functions.rates import smoothed_ctr
from adtally.operators.smoothing import (
    AVERAGES,
    resume_averages,
    final_averages,
    running_averages,
)
from adtally.plans.smoothing import report_current_rates
from tests import traffic
from tests.results import assert_same_rows, read_report_lines, collect_sorted_rows
from tests.sequential import MovingAverages


def make_single_ad_signals(spark, *clicked):
    return traffic.create_dataframe(
        spark, "ad_signals", [(seq, "A", c, 0) for seq, c in enumerate(clicked)]
    )


def make_skewed_signals(spark, num_rows):
    """Generate signals with half the rows on one ad. Timestamps follow seq order, with many ties."""
    return spark.range(num_rows).selectExpr(
        "id AS seq",
        "string(IF(id % 2 = 0, 0, id % 199)) AS ad_id",
        "pmod(xxhash64(id), 6) = 0 AS clicked",
        "timestamp_seconds(id DIV 100) AS ts",
    )


def test_running_averages_match_hand_computed_values(spark):
    averages = running_averages(
        make_single_ad_signals(spark, False, True, False, False, True), alpha=0.5
    )
    assert_same_rows(
        averages.select("n", *AVERAGES, smoothed_ctr()),
        [
            (1, 0.0, 0.5, 0.0),
            (2, 0.5, 0.25, 2.0),
            (3, 0.25, 0.625, 0.4),
            (4, 0.125, 0.8125, 2 / 13),
            (5, 0.5625, 0.40625, 18 / 13),
        ],
    )


def test_ctr_is_null_until_first_impression(spark):
    averages = running_averages(make_single_ad_signals(spark, True, False), alpha=0.5)
    assert_same_rows(averages.select("n", smoothed_ctr()), [(1, None), (2, 0.5)])


@pytest.mark.parametrize("alpha", [1e-9, 0.001, 0.9])
def test_averages_with_hot_key_splitting_match_sequential_reference(
    spark, tiny_pieces, alpha
):
    # With alpha=0.9 the weights overflow after about 300 signals, several times per chunk.
    signals = make_skewed_signals(spark, 30_000)
    reference = MovingAverages(alpha)
    expected = [
        (seq, ad, *reference.add(ad, clicked))
        for seq, ad, clicked, _ in collect_sorted_rows(signals)
    ]
    assert_same_rows(
        running_averages(signals, alpha).select("seq", "ad_id", *AVERAGES), expected
    )

    latest_by_ad = {ad: (ad, *values) for _, ad, *values in expected}
    final = final_averages(signals, alpha).select("ad_id", *AVERAGES)
    assert_same_rows(final, sorted(latest_by_ad.values()))


def test_resuming_from_saved_averages_matches_single_pass(spark):
    signals = make_skewed_signals(spark, 2_000)
    saved = final_averages(signals.filter("seq < 300"), 0.01)
    resumed = resume_averages(
        running_averages(signals.filter("seq >= 300"), 0.01), saved, 0.01
    )
    expected = running_averages(signals, 0.01).filter("seq >= 300")
    assert_same_rows(resumed.select(expected.columns), expected)


def test_averages_stay_accurate_over_millions_of_signals(spark):
    averages = running_averages(
        make_skewed_signals(spark, 2_000_000).withColumn("ad_id", F.lit("A"))
    )
    abs_error = F.expr("abs(click_ma + impression_ma - (1 - pow(0.999, n)))")
    signal_count, max_error = averages.agg(F.max("n"), F.max(abs_error)).first()
    assert signal_count == 2_000_000 and max_error < 1e-11


@pytest.mark.parametrize("alpha", [0, 1, -0.1, float("nan")])
def test_rejects_alpha_outside_open_unit_interval(spark, alpha):
    with pytest.raises(ValueError, match="alpha"):
        running_averages(make_single_ad_signals(spark, False), alpha)


def test_current_rates_are_written_as_report_lines(spark, tmp_path):
    report_current_rates(
        make_single_ad_signals(spark, False, True), str(tmp_path / "report"), alpha=0.5
    )
    assert read_report_lines(tmp_path) == ["Ad: A Clickthrough: 2.0"]
