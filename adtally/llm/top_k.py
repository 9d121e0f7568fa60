"""Exact top-k inner product search using histogram selection.

The full set of scores is never stored or sorted. Each pass scores all vectors against a query block
and returns only histograms, which are summed to narrow the bounds on each query's k-th score. If
many candidates tie, further passes narrow the cutoff id. A final pass applies the cutoff.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import lengths_to_segment_ids, ranges
from adtally.llm.ordering import collect_in_blocks
from adtally.llm.tasks import share
from adtally.sources.scratch import materialize, scratch_path

# Maximum number of scores a task holds in memory at once.
TILE_SCORES = 1 << 20
# Scores are clamped to this magnitude so that the difference of any two fits in a long.
MAX_SCORE = 2**62 - 1

_HITS_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score LONG"
# A bracket holds the score and id bounds of a query's k-th candidate. ``wanted`` is that
# candidate's rank among those within the bounds.
_BRACKET_DTYPE = np.dtype(
    [(name, np.int64) for name in ("low", "high", "first_id", "last_id", "wanted")]
)


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each finite ``embedding`` as ``floor(scale * x)``. Return ``vec_id`` and ``vector``."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return embeddings.filter(is_finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
    typed = vectors.selectExpr("bigint(vec_id)", "CAST(vector AS ARRAY<LONG>)", norm)
    return typed.filter("vec_id IS NOT NULL AND norm IS NOT NULL")


def _to_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), dtype)
    matrix[lengths_to_segment_ids(lengths), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _compute_inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using a float estimate to detect and clamp integer overflow."""
    scores = (vectors @ queries.T).astype(np.int64)
    if queries.dtype == np.float64:
        return scores
    estimates = vectors.astype(float) @ queries.T.astype(float)
    saturated = np.sign(estimates).astype(np.int64) * MAX_SCORE
    return np.where(
        np.abs(estimates) < 1.5 * MAX_SCORE,
        scores.clip(-MAX_SCORE, MAX_SCORE),
        saturated,
    )


@dataclass(frozen=True)
class _Queries:
    """A block of queries and their current search brackets."""

    ids: np.ndarray
    matrix: np.ndarray
    brackets: np.ndarray

    def take(self, indices: np.ndarray) -> "_Queries":
        return _Queries(self.ids[indices], self.matrix[indices], self.brackets[indices])

    def bin_widths(self, bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each histogram bins by score rather than by id, and its bin width."""
        score_span = self.brackets["high"] - self.brackets["low"]
        id_span = self.brackets["last_id"] - self.brackets["first_id"]
        span = np.where(score_span > 0, score_span, id_span).astype(np.uint64)
        return score_span > 0, span // np.uint64(bins) + np.uint64(1)

    def contenders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query indices, vector ids and scores of unpruned pairs, one tile at a time."""
        tile_size = max(TILE_SCORES // len(self.ids), 1)
        low = self.brackets["low"].copy()
        last_id = self.brackets["last_id"].copy()
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = batch[start : start + tile_size]
                vectors = _to_matrix(
                    tile["vector"], self.matrix.shape[1], self.matrix.dtype
                )
                scores = _compute_inner_products(vectors, self.matrix)
                ids = tile["vec_id"].to_numpy()[:, None]
                is_candidate = (scores - (ids > last_id) >= low) & (ids != self.ids)
                row_idx, query_idx = np.nonzero(is_candidate)
                yield query_idx, ids[row_idx, 0], scores[is_candidate]

    def histograms(
        self, batches: Iterator[pa.RecordBatch], bins: int
    ) -> pa.RecordBatch:
        """Return this task's bin counts per bracket, best bin first, up to the ``wanted`` rank."""
        by_score, widths = self.bin_widths(bins)
        high = self.brackets["high"].copy()
        first_id = self.brackets["first_id"].copy()
        counts = np.zeros((len(self.ids), bins), np.int64)
        for query_idx, ids, scores in self.contenders(batches):
            score_offsets = high[query_idx] - scores
            id_offsets = ids - first_id[query_idx]
            offsets = np.where(by_score[query_idx], score_offsets, id_offsets).view(
                np.uint64
            )
            flat_idx = query_idx * bins + (offsets // widths[query_idx]).view(np.int64)
            np.add.at(
                counts.ravel(),
                flat_idx[(score_offsets >= 0) & (ids >= first_id[query_idx])],
                1,
            )
        n_preceding = counts.cumsum(axis=1) - counts
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (n_preceding < self.brackets["wanted"][:, None])
        )
        return pa.record_batch(
            [query_idx, bin_idx, counts[query_idx, bin_idx]], ["query", "bin", "n"]
        )


def _find_cutoff_bins(vectors: DataFrame, queries: _Queries, bins: int) -> pa.Table:
    """Find each query's k-th candidate's ``bin``, its count ``n`` and preceding count ``better``."""
    broadcast_queries = share(vectors.sparkSession, queries)

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = broadcast_queries.value.histograms(batches, bins)
        target_ranks = broadcast_queries.value.brackets["wanted"][
            counts["query"].to_numpy()
        ]
        yield counts.append_column("wanted", pa.array(target_ranks))

    cutoff_bins = (
        vectors.mapInArrow(
            compute_histograms, "query LONG, bin LONG, n LONG, wanted LONG"
        )
        .groupBy("query", "wanted", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "better", F.expr("sum(n) OVER (PARTITION BY query ORDER BY bin) - n")
        )
        .filter("better < wanted AND wanted <= better + n")
        .select("query", "bin", "n", "better")
        .toArrow()
    )
    broadcast_queries.unpersist()
    return cutoff_bins


def _refine_brackets(vectors: DataFrame, queries: _Queries, k: int, bins: int) -> None:
    """Narrow the brackets in place until each has a single score and at most k excess candidates."""
    pending = np.arange(len(queries.ids))
    while len(pending):
        cutoff_bins = _find_cutoff_bins(vectors, queries.take(pending), bins)
        query_idx, bin_idx, n_in_bin, n_preceding = (
            column.to_numpy() for column in cutoff_bins.columns
        )
        # A query with no cutoff bin has fewer than k candidates, so all of them are kept.
        pending = pending[query_idx]
        by_score, widths = queries.take(pending).bin_widths(bins)
        bracket = queries.brackets[pending]
        widths = widths.astype(np.int64)
        bracket["wanted"] -= n_preceding
        bracket["high"] -= np.where(by_score, bin_idx * widths, 0)
        bracket["low"] = np.maximum(
            bracket["low"], bracket["high"] - by_score * (widths - 1)
        )
        bracket["first_id"] += np.where(by_score, 0, bin_idx * widths)
        id_span = (bracket["last_id"] - bracket["first_id"]).view(np.uint64)
        keep_last_id = by_score | (id_span < widths.view(np.uint64))
        bracket["last_id"][~keep_last_id] = (bracket["first_id"] + widths - 1)[
            ~keep_last_id
        ]
        queries.brackets[pending] = bracket
        has_excess = (n_in_bin > bracket["wanted"] + k) & (
            bracket["first_id"] < bracket["last_id"]
        )
        pending = pending[(bracket["low"] < bracket["high"]) | has_excess]


def _best(vectors: DataFrame, queries: _Queries, k: int) -> DataFrame:
    broadcast_queries = share(vectors.sparkSession, queries)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for query_idx, ids, scores in broadcast_queries.value.contenders(batches):
            columns = [query_idx, broadcast_queries.value.ids[query_idx], ids, scores]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        vectors.mapInArrow(
            select_candidates, "query LONG, query_id LONG, vec_id LONG, score LONG"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bins: int = 256,
    block_size: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query's own id is excluded, ties go
    to the smaller id, and a query with fewer than ``k`` candidates returns them all. Queries are
    broadcast in blocks of ``block_size`` components plus bins; each scans the vectors a few times.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are ignored. Scores
    are clamped to ``MAX_SCORE`` in magnitude. Queries are deduplicated, but each occurrence of a
    duplicate candidate is ranked separately.
    """
    if k < 1 or bins < 4 or block_size < 1:
        raise ValueError("k and block_size must be positive, and bins at least 4")
    spark = vectors.sparkSession
    valid_vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    stats = valid_vectors.selectExpr("min(vec_id)", "max(vec_id)", "max(norm)")
    min_id, max_id, max_norm = stats.head()
    candidates = valid_vectors.drop("norm")
    distinct_queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
    if max_norm is None or distinct_queries.isEmpty():
        return spark.createDataFrame([], _HITS_SCHEMA)

    folder = scratch_path(spark, "top-k")
    cost = F.size("vector") + bins
    for block_id, rows in enumerate(
        collect_in_blocks(distinct_queries, ["vec_id", "vector"], cost, block_size)
    ):
        # Scores are bounded by the product of the norms. float64 is exact for integers below 2^53.
        bounds = rows["norm"].to_numpy() * max_norm * (1 + 1e-9)
        score_limits = [min(int(bound) + 1, MAX_SCORE) for bound in bounds]
        dtype = np.float64 if max(score_limits) < 2**53 else np.int64
        brackets = np.array(
            [(-limit, limit, min_id, max_id, k) for limit in score_limits],
            _BRACKET_DTYPE,
        )
        query_vectors = rows["vector"].combine_chunks()
        matrix = _to_matrix(
            query_vectors, query_vectors.value_lengths().to_numpy().max(), dtype
        )
        block = _Queries(rows["vec_id"].to_numpy(), matrix, brackets)
        _refine_brackets(candidates, block, k, bins)
        _best(candidates, block, k).write.parquet(f"{folder}/block={block_id}")
    return spark.read.schema(_HITS_SCHEMA).parquet(folder).drop("block")
