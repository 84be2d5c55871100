"""Deterministic, size-limited sampling for model training. Fitted models are applied to all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import sanitize_text
from geopanel.operators.skew import spread
from geopanel.storage import checkpoint

_HASH_BITS = 62


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes, regardless of partitioning."""
    key_hash = _sampling_hash(key)
    # Prefilter by hash so that each task does not send its own top ``max_rows`` rows.
    fraction = min(1.0, (1.2 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(key_hash <= int(fraction * (1 << _HASH_BITS)))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def balanced_sample(
    df: DataFrame, strata: Sequence[str], key: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows, split roughly equally across strata as their sizes allow.

    Stratum sizes are broadcast, so the number of strata must not grow with the data. ``key`` must
    be unique within each stratum.
    """
    stratum_sizes = F.broadcast(
        df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    )
    expected_rank = _sampling_hash(key) / float(1 << _HASH_BITS) * F.col("stratum_size")
    candidates = df.join(stratum_sizes, list(strata)).filter(expected_rank <= max_rows)
    return candidates.orderBy(expected_rank).limit(max_rows).select(df.columns)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct ``(text, label)`` pairs from up to ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1
    are ignored. Texts are deduplicated within each label. The sample is drawn from the labels and
    broadcast to avoid shuffling the documents.
    """
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label")
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = examples.select(sanitize_text("text").alias("text"), "label").distinct()
    return checkpoint(spread(examples, "text"))


def _sampling_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
