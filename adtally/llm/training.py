"""Size-limited sampling of labelled documents for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.documents import doc_key
from adtally.llm.linear import SPARSE_ROW, SparseRows
from adtally.llm.tasks import map_texts
from adtally.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total bytes of text in a training sample."""

    rows: int
    text_bytes: int


def _select_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct texts in hash order, up to ``limits``, returning hash, key and labels."""
    label_cols = labels.drop("doc_id").columns
    labelled = labels.dropna(how="all", subset=label_cols).select(
        "doc_id", F.struct(*label_cols).alias("y")
    )
    size = F.octet_length("text").alias("size")
    doc_sizes = docs.select("doc_id", doc_key(), F.xxhash64("text").alias("draw"), size)
    distinct_texts = materialize(
        doc_sizes.filter(F.col("size").between(1, limits.text_bytes))
        .join(labelled, "doc_id")
        .groupBy("draw", "size")
        .agg(F.min(F.struct("key", "y")).alias("first")),
        "labelled-texts",
    )
    # Downsample before the sort and limit so that each task doesn't emit a full-size sample.
    fraction = (2 * limits.rows + 100) / max(distinct_texts.count(), 1)
    candidates = distinct_texts.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    sample = candidates.orderBy("draw").limit(limits.rows).toArrow()
    capped = sample[
        : np.searchsorted(np.cumsum(sample["size"]), limits.text_bytes, side="right")
    ]
    return docs.sparkSession.createDataFrame(capped, distinct_texts.schema).select(
        "draw", "first.*"
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    extract_features: Callable[[pa.Array], SparseRows],
    limits: SampleLimits,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and label matrix (NaN for null) of a sample of untruncated texts.

    ``labels`` has ``doc_id`` and numeric columns. Identical texts are deduplicated, keeping the
    labels of the lowest id, so duplicates neither gain extra weight nor leak across folds. Empty
    texts and unlabelled rows are excluded. The sample is independent of the input partitioning.
    """
    sampled_labels = _select_sample(docs, labels, limits)
    features = map_texts(lambda texts: extract_features(texts).to_arrow(), SPARSE_ROW)
    sample = (
        docs.select(doc_key(), "text")
        .join(F.broadcast(sampled_labels), "key")
        .dropDuplicates(["draw"])
        .select("draw", "y", features.alias("x"))
        .toArrow()
        .sort_by("draw")
    )
    targets = np.column_stack([column.to_numpy() for column in sample["y"].flatten()])
    return SparseRows.from_arrow(sample["x"].combine_chunks()), targets.astype(float)
