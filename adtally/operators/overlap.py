"""Exact overlap join that finds users who share several slots, without a full self-join per slot.

Four optimizations limit the cost of hot slots, following Deng, Tao and Li, "Overlap Set Similarity
Joins with Theoretical Guarantees" (2018):

* Users with identical slot sets are collapsed into one weighted representative.
* Users with small slot sets are never joined to each other. Their partners are counted by
  inclusion-exclusion over the subsets of their slots.
* Users with large slot sets are joined on slot combinations, so every joined pair is a true link,
  regardless of slot size.
* A user probes individual slots for candidates only when that is cheaper, e.g. for a bot with
  thousands of low-traffic slots. Prefix filtering then skips the user's largest slots, since any
  partner must also appear in one of the others.
"""

from functools import reduce
from math import comb
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.components import find_connected_components
from adtally.operators.skew import lookup
from adtally.sources.scratch import materialize

# A user with up to this many slots is expanded into at most 2 ** FEW_SLOTS subsets.
FEW_SLOTS = 8
# Hot slots are salted into buckets of about this many users to spread them across tasks.
USERS_PER_TASK = 256

_EXPLODE_SALTS_EXPR = (
    f"explode(sequence(0, ceil(crowd / {USERS_PER_TASK}) - 1)) AS part"
)
_USER_SALT_EXPR = f"pmod(xxhash64(user_id), ceil(crowd / {USERS_PER_TASK})) AS part"


class _LinkResult(NamedTuple):
    # (user_id, partners): partial counts that sum to each user's linked users, including the user.
    partners: DataFrame
    # (user_id, other): enough edges to preserve the connected components of the full link graph.
    edges: DataFrame


def _fingerprint_slot_sets(visits: DataFrame, min_overlap: int) -> DataFrame:
    """Compute the ``size`` and 128-bit ``fingerprint`` of each user's slot set.

    Users with fewer than ``min_overlap`` slots are dropped.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "slot")) for seed in range(2))
    return (
        visits.groupBy("user_id")
        .agg(F.count("*").alias("size"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("size") >= min_overlap)
    )


def _links_by_subsets(visits: DataFrame, min_overlap: int) -> _LinkResult:
    """Find links between users with small slot sets by enumerating their subsets."""
    subsets = (
        visits.groupBy("user_id", "weight")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(slots)) - 1)) AS mask")
        .filter(F.bit_count("mask") >= min_overlap)
        .selectExpr(
            "user_id",
            "weight",
            "filter(slots, (_, i) -> getbit(mask, i) = 1) AS subset",
        )
    )
    subset_stats = subsets.groupBy("subset").agg(
        F.sum("weight").alias("holders"), F.min("user_id").alias("other")
    )
    joined = lookup(subsets, subset_stats, ["subset"], "inner")
    # Inclusion-exclusion coefficients count each partner once, however many subsets are shared.
    coefficients = [
        (-1) ** k * comb(min_overlap + k - 1, k) for k in range(FEW_SLOTS + 1)
    ]
    coefficient = F.get(F.lit(coefficients), F.size("subset") - min_overlap)
    return _LinkResult(
        partners=joined.select(
            "user_id", (coefficient * F.col("holders")).alias("partners")
        ),
        edges=joined.filter(F.size("subset") == min_overlap).select("user_id", "other"),
    )


def _with_probe_flag(visits: DataFrame, min_overlap: int) -> DataFrame:
    """Add ``probes``, true for large-set users with fewer probe matches than slot combinations."""
    slot_rank_window = Window.partitionBy("user_id").orderBy(F.desc("crowd"), "slot")
    num_combinations_sql = " * ".join(
        f"(size - {n}) / {n + 1}" for n in range(min_overlap)
    )
    probing_users = (
        visits.filter(F.col("size") > FEW_SLOTS)
        .withColumn("place", F.row_number().over(slot_rank_window))
        .filter(F.col("place") >= min_overlap)
        .groupBy("user_id", "size")
        .agg(F.sum("crowd").alias("meetings"))
        .filter(f"meetings < {num_combinations_sql}")
        .selectExpr("user_id", "true AS probes")
    )
    return lookup(visits, probing_users, ["user_id"]).fillna({"probes": False})


def _links_by_combinations(visits: DataFrame, min_overlap: int) -> _LinkResult:
    """Find links between non-probing users where at least one has a large slot set."""
    combos = (
        visits.groupBy("user_id", "weight", (F.col("size") > FEW_SLOTS).alias("asks"))
        .agg(F.sort_array(F.collect_list("slot")).alias("rest"))
        .withColumn("chosen", F.array())
    )
    for _ in range(min_overlap):
        combos = combos.selectExpr("*", "posexplode(rest)").selectExpr(
            "user_id",
            "weight",
            "asks",
            "slice(rest, pos + 2, size(rest)) AS rest",
            "concat(chosen, array(col)) AS chosen",
        )
    counts = combos.groupBy("chosen").agg(
        F.count("*").alias("crowd"), F.max("asks").alias("asked")
    )
    eligible = counts.filter("asked AND crowd > 1").select("chosen", "crowd")
    shared = materialize(
        lookup(combos.drop("rest"), eligible, ["chosen"], "inner"), "combinations"
    )
    replicated = shared.filter("asks").selectExpr(
        "user_id", "weight", "chosen", _EXPLODE_SALTS_EXPR
    )
    salted = shared.selectExpr(
        "user_id AS other",
        "weight AS other_weight",
        "asks AS other_asks",
        "chosen",
        _USER_SALT_EXPR,
    )
    pairs = replicated.join(salted, ["chosen", "part"]).drop("chosen", "part")
    self_pairs = visits.filter(F.col("size") > FEW_SLOTS).selectExpr(
        "user_id",
        "weight",
        "user_id AS other",
        "weight AS other_weight",
        "true AS other_asks",
    )
    return _symmetrize_links(pairs.unionByName(self_pairs).distinct())


def _symmetrize_links(pairs: DataFrame) -> _LinkResult:
    """Build partner counts and edges, adding reverse counts for pairs found from one side only."""
    links = materialize(pairs, "linked-users")
    reverse = links.filter("NOT other_asks").selectExpr(
        "other AS user_id", "weight AS partners"
    )
    return _LinkResult(
        partners=links.selectExpr("user_id", "other_weight AS partners").unionByName(
            reverse
        ),
        edges=links.select("user_id", "other"),
    )


def _links_by_probing(visits: DataFrame, min_overlap: int) -> _LinkResult:
    """Find links that involve at least one probing user, using prefix filtering."""
    probe_visits = visits.filter("probes")
    slot_rank_window = Window.partitionBy("user_id").orderBy(F.desc("crowd"), "slot")
    skipped_slots = (
        probe_visits.withColumn("place", F.row_number().over(slot_rank_window))
        .filter(F.col("place") < min_overlap)
        .select("user_id", "slot")
    )
    probes = probe_visits.join(
        skipped_slots, ["user_id", "slot"], "left_anti"
    ).selectExpr("user_id", "weight", "slot", _EXPLODE_SALTS_EXPR)
    salted = visits.selectExpr(
        "user_id AS other",
        "weight AS other_weight",
        "probes AS other_asks",
        "slot",
        _USER_SALT_EXPR,
    )
    pair_columns = ["user_id", "weight", "other", "other_weight", "other_asks"]
    overlap_counts = (
        probes.join(salted, ["slot", "part"]).groupBy(*pair_columns).count()
    )
    candidates = materialize(overlap_counts, "candidate-pairs")
    # Skipped slots still count toward the overlap, so check them for the few candidate pairs.
    return _symmetrize_links(
        lookup(candidates, skipped_slots, ["user_id"])
        .join(salted.select("other", "slot", "part"), ["other", "slot"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("count") + F.count("part")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
    )


def find_linked_groups(visits: DataFrame, min_overlap: int) -> DataFrame:
    """Find and group users who share at least ``min_overlap`` slots with another user.

    ``visits`` has one row per ``user_id`` and ``slot``, with the slot's user count in ``crowd``.
    The result has one row per linked user: ``links`` is the number of direct partners, and
    ``group_id`` is the smallest user id in the user's connected component.
    """
    slot_sets = materialize(_fingerprint_slot_sets(visits, min_overlap), "slot-sets")
    distinct_sets = slot_sets.groupBy("size", "fingerprint").agg(
        F.min("user_id").alias("leader"), F.count("*").alias("weight")
    )
    representatives = distinct_sets.selectExpr("leader AS user_id", "size", "weight")
    weighted = materialize(
        lookup(visits, representatives, ["user_id"], "inner"), "weighted-visits"
    )

    results = [
        _links_by_subsets(weighted.filter(F.col("size") <= FEW_SLOTS), min_overlap)
    ]
    flagged = _with_probe_flag(weighted, min_overlap)
    if not flagged.filter(f"size > {FEW_SLOTS} AND NOT probes").isEmpty():
        results.append(
            _links_by_combinations(flagged.filter("NOT probes"), min_overlap)
        )
    if not flagged.filter("probes").isEmpty():
        results.append(_links_by_probing(flagged, min_overlap))
    links = _LinkResult(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)))
    components = find_connected_components(links.edges).toDF("leader", "root")
    groups_by_set = (
        links.partners.groupBy(F.col("user_id").alias("leader"))
        .agg((F.sum("partners") - 1).alias("links"))
        .filter("links > 0")
        .join(components, "leader", "left")
        .join(distinct_sets, "leader")
        .selectExpr("size", "fingerprint", "nvl(root, leader) AS group_id", "links")
    )
    members = lookup(slot_sets, groups_by_set, ["size", "fingerprint"], "inner")
    return members.select("user_id", "group_id", "links")
