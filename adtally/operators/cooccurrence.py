"""Count the users shared by each pair of ads using blocked matrix multiplication.

With X as the binary user-by-ad matrix, the co-occurrence counts are the entries of X'X. Each task
multiplies the rows of its own users and emits only nonzero entries, so ad pairs are never
materialized per user. Ads are split into tiles to bound the size of both a user's row and a
task's matrix.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.skew import lookup
from adtally.operators.timeline import index_distinct_values
from adtally.sources.scratch import materialize

ADS_PER_TILE = 1_024


def baskets_to_coo_indices(baskets: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the COO row and column indices of the binary matrix with one row per basket."""
    return np.repeat(np.arange(len(baskets)), baskets.map(len)), np.concatenate(
        baskets.to_numpy()
    )


def _multiply_tiles(batches: Iterable[pd.DataFrame], tile_size: int) -> np.ndarray:
    """Return the matrix product of two tiles, summed over batches of users."""
    product = np.zeros((tile_size, tile_size), dtype=np.int64)
    for batch in batches:
        right = np.zeros((len(batch), tile_size), dtype=np.uint8)
        right[baskets_to_coo_indices(batch["right"])] = 1
        users, ads = baskets_to_coo_indices(batch["left"])
        for ad, entries in pd.Series(users).groupby(ads).indices.items():
            product[ad] += right[users[entries]].sum(axis=0, dtype=np.int32)
    return product


def _build_tile_pairs(baskets: DataFrame, tiles: int) -> DataFrame:
    """Pair each user's baskets for every pair of tiles in which the user has ads."""
    if tiles <= 1:
        return baskets.selectExpr(
            "tile AS upper", "tile AS lower", "ads AS left", "ads AS right"
        )
    left = baskets.toDF("user_id", "upper", "left")
    right = baskets.toDF("user_id", "lower", "right")
    tile_pairs = left.join(right, "user_id").where("upper <= lower").drop("user_id")
    return tile_pairs.sortWithinPartitions("upper", "lower")


def count_shared_users(
    interactions: DataFrame, tile_size: int = ADS_PER_TILE
) -> DataFrame:
    """Count ``shared`` users for each pair ``ad_a <= ad_b``, given ``(user_id, ad_id)`` rows.

    An ad paired with itself gives its distinct user count. Duplicate rows don't affect the result.
    """

    def compute_partial_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        keyed_batches = (
            item for batch in batches for item in batch.groupby(["upper", "lower"])
        )
        for (row_tile, col_tile), group in groupby(keyed_batches, key=itemgetter(0)):
            product = _multiply_tiles((batch for _, batch in group), tile_size)
            a, b = np.nonzero(np.triu(product) if row_tile == col_tile else product)
            yield pd.DataFrame(
                {
                    "a": a + row_tile * tile_size,
                    "b": b + col_tile * tile_size,
                    "shared": product[a, b],
                }
            )

    ad_index = materialize(
        index_distinct_values(interactions, "ad_id").select("ad_id", "place"),
        "ad-numbers",
    )
    baskets = (
        lookup(interactions, ad_index, ["ad_id"], "inner")
        .groupBy("user_id", F.expr(f"place DIV {tile_size} AS tile"))
        .agg(F.expr(f"collect_set(int(place % {tile_size})) AS ads"))
    )
    return (
        _build_tile_pairs(baskets, tiles=-(-ad_index.count() // tile_size))
        .mapInPandas(compute_partial_counts, "a BIGINT, b BIGINT, shared BIGINT")
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .join(ad_index.toDF("ad_a", "a"), "a")
        .join(ad_index.toDF("ad_b", "b"), "b")
        .select("ad_a", "ad_b", "shared")
    )
