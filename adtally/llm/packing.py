"""Length-bucketed sequence batching that minimises padding for a limited number of buckets."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import lengths_to_offsets
from adtally.llm.ordering import with_running_total
from adtally.llm.tasks import share
from adtally.llm.tokenizer import Tokenizer, token_count
from adtally.sources.scratch import materialize


def find_optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths, in ascending order, that minimise total padding.

    Uses dynamic programming: ``cost[b, j]`` is the minimum padded size of the j shortest lengths
    in b buckets. Ties are broken in favour of the wider last bucket.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = np.full((buckets + 1, len(lengths) + 1), 1 << 62)
    cost[:, 0] = 0
    bucket_starts = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidates = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], bucket_starts[1:, end] = candidates.min(
            axis=1
        ), candidates.argmin(axis=1)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = bucket_starts[buckets - len(boundaries) + 1, end]
    return boundaries[::-1]


def _lookup_by_bucket(values) -> Column:
    return F.array(*(F.lit(int(value)).cast("long") for value in values))[
        F.col("bucket")
    ]


def assign_bucketed_batches(
    lengths_df: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to batches.

    Documents are split into chunks of at most ``max_length`` tokens, so nothing is truncated. Each
    output row is one chunk (``piece``) of ``n_tokens`` starting at ``token_start``, with its
    ``bucket``, ``padded_length``, ``batch_id`` and ``position`` in the batch. Every batch except
    the last in a bucket holds as many padded chunks as fit in ``token_budget``. ``seed`` shuffles
    the chunks within each bucket, and the result is independent of partitioning.

    Null or non-positive lengths produce no chunks. Null ids are treated like any other id, and
    duplicate rows are packed once per occurrence.
    """
    if not (0 < max_length <= token_budget and buckets > 0):
        raise ValueError(
            "max_length and buckets must be positive, and a piece must fit the budget"
        )
    valid_df = lengths_df.select("doc_id", F.col("n_tokens").cast("long")).filter(
        "n_tokens > 0"
    )
    chunk_expr = (
        f"posexplode(sequence(0L, n_tokens - 1, {max_length}L)) AS (piece, token_start)"
    )
    chunks_df = materialize(
        valid_df.selectExpr("doc_id", chunk_expr, "n_tokens").withColumn(
            "n_tokens", F.expr(f"least(n_tokens - token_start, {max_length})")
        ),
        "pieces",
    )
    histogram = dict(chunks_df.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]

    bucket_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.array(boundaries)
    batch_offsets = accumulate(-(-bucket_counts // batch_sizes), initial=0)

    bucketed_df = chunks_df.withColumns(
        {
            "bucket": F.size(
                F.filter(F.lit(boundaries), lambda bound: bound < F.col("n_tokens"))
            ),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "piece"),
        }
    )
    order_cols = ["bucket", "draw", "doc_id", "piece", "n_tokens"]
    ranked_df, _ = with_running_total(bucketed_df, order_cols, F.lit(1), "rank")
    ranked_df = ranked_df.withColumns(
        {
            "rank": F.col("rank")
            - _lookup_by_bucket(lengths_to_offsets(bucket_counts)),
            "room": _lookup_by_bucket(batch_sizes),
        }
    )
    return ranked_df.select(
        *chunks_df.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (_lookup_by_bucket(batch_offsets) + F.expr("rank DIV room")).alias("batch_id"),
        F.expr("int(rank % room) AS position"),
    )


def pack_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, **options: int
) -> DataFrame:
    """Count each document's tokens and batch the documents with ``assign_bucketed_batches``.

    Counts include a trailing end-of-text token, so a null text counts as one token.
    """
    lengths_df = docs_df.select(
        "doc_id", token_count(share(docs_df.sparkSession, tokenizer))
    )
    return assign_bucketed_batches(lengths_df, **options)
