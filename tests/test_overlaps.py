"""Tests for user co-occurrence and click rings, including inputs too large for an all-pairs join."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from adtally.operators import overlap
from adtally.operators.components import find_connected_components
from adtally.operators.cooccurrence import count_shared_users
from adtally.plans.fraud import click_rings, find_click_rings
from tests import traffic
from tests.results import assert_same_rows, expected_result, collect_sorted_rows
from tests.traffic import SECOND


@pytest.mark.parametrize("tile_size", [4, 1_024])
def test_shared_user_counts_match_brute_force(spark, tile_size):
    rng = random.Random(1)
    ads = ["", "é", *map(str, range(21))]
    ads_by_user = {
        f"u{n}": rng.sample(ads, rng.choice([1, 2, 5, len(ads)])) for n in range(60)
    }
    views = [
        (user, ad) for user, user_ads in ads_by_user.items() for ad in user_ads * 2
    ]
    pairs = (
        p
        for user_ads in ads_by_user.values()
        for p in combinations_with_replacement(sorted(user_ads), 2)
    )
    result = count_shared_users(
        spark.createDataFrame(views, "user_id STRING, ad_id STRING"), tile_size
    )
    assert collect_sorted_rows(result) == sorted(
        (*pair, count) for pair, count in Counter(pairs).items()
    )


def test_connected_components_on_long_chains(spark):
    shuffled_nodes = random.Random(2).sample(range(1_000, 1_300), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (5_000, 5_000),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_sorted_rows(roots) == [
        (root + n, root) for root in (0, 1_000) for n in range(1, 300)
    ]


def write_ring_dataset(data_dir):
    """Write clicks with low- and high-activity users, identical slot sets, two hot slots and a user chain."""
    rng = random.Random(3)
    slots = {
        f"u{n}": rng.sample(range(150), rng.choice([2, 3, 5, 7, 9, 14]))
        for n in range(90)
    }
    slots = {
        user: user_slots + rng.sample([200, 201], rng.randrange(3))
        for user, user_slots in slots.items()
    }
    slots |= {f"twin {n}": slots[f"u{n // 2}"] for n in range(12)}
    slots |= {
        f"close {n}": rng.sample(range(300, 310), rng.randint(3, 10)) for n in range(15)
    }
    slots |= {
        f"busy {n}": rng.sample(range(500, 540), rng.choice([4, 9, 10]))
        for n in range(120)
    }
    slots |= {"robot": [*range(100), *range(500, 510)], "busy twin": slots["busy 1"]}
    slots |= {f"chain {n}": list(range(400 + 3 * n, 406 + 3 * n)) for n in range(9)}
    clicks = [
        (user, str(slot % 2), "click", slot // 2 * SECOND + rng.randrange(SECOND))
        for user, user_slots in slots.items()
        for slot in user_slots + user_slots[:1]
    ]
    return traffic.write_tables(data_dir, ad_events=traffic.history(clicks))


def test_click_rings_match_all_pairs_join(spark, tmp_path):
    data_dir = write_ring_dataset(tmp_path)
    assert_same_rows(
        click_rings(spark, data_dir), expected_result(data_dir, "plans/click_rings")
    )


def test_click_rings_with_broadcast_disabled(
    spark, tmp_path, tiny_pieces, no_broadcasts
):
    data_dir = write_ring_dataset(tmp_path)
    assert_same_rows(
        click_rings(spark, data_dir), expected_result(data_dir, "plans/click_rings")
    )


def test_finds_large_rings_without_enumerating_edges(spark):
    # 40,000 users share three slots and differ in a fourth; 20,000 more share twelve others.
    clicks = spark.range(60_000).selectExpr(
        "format_string('%05d', id) AS user_id",
        "explode(IF(id < 40000, array(0, 1, 2, 100 + id DIV 2), sequence(10L, 21))) AS slot",
    )
    events = clicks.selectExpr(
        "xxhash64(user_id, slot) AS seq",
        "user_id",
        "'A' AS ad_id",
        "true AS is_click",
        "timestamp_seconds(slot) AS ts",
    )
    assert collect_sorted_rows(
        find_click_rings(events).groupBy("ring_id", "ring_size", "links").count()
    ) == [
        ("00000", 40_000, 39_999, 40_000),
        ("40000", 20_000, 19_999, 20_000),
    ]


def test_users_with_ten_hot_slots_do_not_cause_join_explosion(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label, materialize=overlap.materialize):
        materialized[label] = materialize(df, label)
        return materialized[label]

    # Each user's slots follow a distinct polynomial of degree <= 2 (mod 11). Any two users
    # share at most two slots, so none of these 1,331 users are linked.
    visits = spark.range(11**3).selectExpr("id", "explode(sequence(0, 9)) AS x")
    slot_expr = "x * 11 + (id DIV 121 * x * x + id DIV 11 * x + id) % 11 AS slot"
    monkeypatch.setattr(overlap, "materialize", materialize_spy)
    groups = overlap.find_linked_groups(
        visits.selectExpr("id AS user_id", slot_expr, "121 AS crowd"), 3
    )
    assert (
        groups.isEmpty()
        and max(df.count() for df in materialized.values()) == visits.count()
    )
