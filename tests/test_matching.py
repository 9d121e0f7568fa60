from collections import defaultdict

from adtally.operators.events import filter_complete_events
from adtally.operators.matching import (
    match_seen_users,
    opposite_kind_signals,
    to_signals,
)
from tests import traffic
from tests.results import collect_sorted_rows

# Events are encoded as kind (I or C), user and ad; signals as ad and clicked (- false, + true).
# Each case is (events, expected seen-before signals, expected opposite-kind signals).
CASES = {
    "no click": ("IuA", "A-", "A-"),
    "normal click": ("IuA CuA", "A- A+", "A- A+"),
    "click first": ("CuA IuA", "A- A+", "A- A+"),
    "orphan click": ("CuA", "", ""),
    "repeated impression": ("IuA IuA", "A- A- A+", "A- A-"),
    "two orphan clicks": ("CuA CuA", "A+", ""),
    "double click": ("IuA CuA CuA", "A- A+ A+", "A- A+"),
    "different ad": ("IuA CuB", "A- B+", "A-"),
    "different user": ("IuA CvA", "A-", "A-"),
}
KINDS = {"I": "impression", "C": "click"}


def make_duplicated_events(spark):
    events = [
        (f"{case}:{user}", f"{case}:{ad}", KINDS[kind], ts)
        for case, (encoded_events, _, _) in CASES.items()
        for ts, (kind, user, ad) in enumerate(encoded_events.split())
    ]
    return filter_complete_events(
        traffic.create_dataframe(spark, "ad_events", 2 * traffic.history(events))
    )


def group_by_case(signals_df):
    signals_by_case = defaultdict(list)
    for _, clicked, ad_id in collect_sorted_rows(
        signals_df.select("seq", "clicked", "ad_id")
    ):
        case, ad = ad_id.split(":")
        signals_by_case[case].append(ad + "-+"[clicked])
    return {case: " ".join(signals_by_case[case]) for case in CASES}


def test_seen_before_rule(spark):
    signals_df = to_signals(match_seen_users(make_duplicated_events(spark)))
    assert group_by_case(signals_df) == {
        case: expected for case, (_, expected, _) in CASES.items()
    }


def test_opposite_kind_rule(spark):
    signals_df = opposite_kind_signals(make_duplicated_events(spark))
    assert group_by_case(signals_df) == {
        case: expected for case, (_, _, expected) in CASES.items()
    }


def test_known_users_match_from_their_first_event(spark):
    known_users_df = traffic.create_dataframe(
        spark, "known_users", [("orphan click:u", None)] * 2
    )
    signals = group_by_case(
        to_signals(
            match_seen_users(make_duplicated_events(spark), known_users=known_users_df)
        )
    )
    assert (signals["orphan click"], signals["no click"]) == ("A+", "A-")
