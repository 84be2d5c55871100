"""Logistic regression on words and stems, with counterfactual logit pairing (Garg et al. 2019).

Some identity terms appear mostly in toxic training examples, so a naive classifier flags every
mention of them. This loss also penalises score differences between a sentence and its
identity-swapped counterfactual, which shifts weight onto the abusive language itself.

Word weights are constrained to be non-negative, so benign words cannot offset abusive ones. Only
the log of the text length can lower a score, to compensate for chance matches in long texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import map_texts, slice_by_bytes
from geopanel.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from geopanel.llm.sampling import sample_labelled_texts
from geopanel.llm.toxicity.counterfactuals import (
    IDENTITY_TERMS,
    SENTENCES_PER_TERM,
    swap_identities,
)
from geopanel.llm.toxicity.features import count_features

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_FEATURES = 1_000

# L1 and L2 regularisation strengths, relative to the summed log loss.
_LASSO, _RIDGE = 0.3, 0.01
_TYPICAL_TEXT_BYTES = 1_000
_COUNTING_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model whose ``weights`` cover the ``features``, then text length and intercept."""

    features: pa.Array
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(sigmoid(_design(texts, self.features).times(self.weights)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    sentences_per_term: int = SENTENCES_PER_TERM,
) -> ToxicityModel:
    """Fit on up to ``max_examples`` documents that have a ``label``: 1 for toxic, else 0.

    The objective is the mean log loss plus ``counterfactual_weight`` times the mean squared logit
    difference when identity terms are swapped, using up to ``sentences_per_term`` sentences per
    term. Spark selects the ``max_features`` features most associated with toxicity, and only their
    counts are collected. If either class is missing, training is skipped and every text scores 0.
    """
    examples = sample_labelled_texts(documents, labels, max_examples)
    class_sizes = dict(examples.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return ToxicityModel(pa.array([], pa.string()), np.array([0.0, -np.inf]))
    features = _select_top_features(
        examples, class_sizes[1], class_sizes[0], max_features
    )

    labelled = _collect_sample(examples, ["text"], features)
    counterfactuals = swap_identities(examples, identity_terms, sentences_per_term)
    pairs = _collect_sample(counterfactuals, ["sentence", "swapped"], features)
    original, swapped = (
        _to_sparse_matrix(pairs[name], features) for name in ("sentence", "swapped")
    )
    pair_weight = counterfactual_weight * len(labelled) / max(1, len(pairs))
    is_word = np.arange(len(features) + 2) < len(features)

    def penalty_gradient(weights: np.ndarray) -> np.ndarray:
        logit_diffs = original.times(weights) - swapped.times(weights)
        pair_grad = original.transposed_times(logit_diffs) - swapped.transposed_times(
            logit_diffs
        )
        return 2 * pair_weight * pair_grad + _LASSO * is_word + 2 * _RIDGE * weights

    design = _to_sparse_matrix(labelled["text"], features)
    targets = labelled["label"].to_numpy()
    lower_bounds = np.where(is_word, 0.0, -np.inf)
    return ToxicityModel(
        features, fit_logistic(design, targets, penalty_gradient, lower_bounds)
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with the probability that the full ``text`` is toxic.

    The score depends only on the text, so duplicates score the same. Null and empty texts are
    scored like a short text with no known features. All rows and other columns are preserved.
    """
    return documents.withColumn(name, map_texts("text", model.score, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that ``with_toxicity`` scores below ``threshold``, leaving columns unchanged."""
    return documents.filter(map_texts("text", model.score, "double") < threshold)


def _design(texts: pa.Array, features: pa.Array) -> SparseMatrix:
    """Build the design matrix: log-scaled feature counts, then log length and intercept columns."""
    counts, _ = count_features(texts, features)
    n_texts, n_features = counts.shape
    log_length = np.log(
        np.maximum(1, pc.binary_length(texts).to_numpy() / _TYPICAL_TEXT_BYTES)
    )
    return SparseMatrix(
        np.r_[counts.rows, np.tile(np.arange(n_texts), 2)],
        np.r_[counts.columns, np.repeat([n_features, n_features + 1], n_texts)],
        np.r_[np.log1p(counts.values), log_length, np.ones(n_texts)],
        (n_texts, n_features + 2),
    )


def _select_top_features(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> pa.Array:
    """Select the top features by their document frequency and lift in the toxic class."""
    partial_counts = examples.mapInArrow(
        _class_counts, "feature string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    n_texts = n_toxic + n_clean
    lift = F.expr(f"toxic / (toxic + clean + 1) * {n_texts} / {n_toxic}")
    ranked = counts.filter(lift > 1).orderBy(
        F.desc(F.log("toxic") * F.log(lift)), "feature"
    )
    return pa.array([row.feature for row in ranked.limit(limit).collect()], pa.string())


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
            counts, names = count_features(batch["text"][batch_slice])
            is_toxic = batch["label"][batch_slice].to_numpy()[counts.rows] == 1
            yield pa.record_batch(
                {
                    "feature": names,
                    "toxic": np.bincount(
                        counts.columns[is_toxic], minlength=len(names)
                    ),
                    "clean": np.bincount(
                        counts.columns[~is_toxic], minlength=len(names)
                    ),
                }
            )


def _collect_sample(
    df: DataFrame, text_cols: Sequence[str], features: pa.Array
) -> pa.Table:
    """Collect a sample in deterministic order, encoding ``text_cols`` as design matrix rows."""
    encoded = {name: _encode_design_rows(name, features) for name in text_cols}
    keyed = df.withColumn("order", F.xxhash64(*df.columns))
    return keyed.withColumns(encoded).toArrow().sort_by("order")


def _encode_design_rows(text_col: str, features: pa.Array) -> Column:
    def encode(texts: pa.Array) -> pa.Array:
        design = _design(texts, features)
        order = design.rows.argsort(stable=True)
        offsets = np.searchsorted(design.rows[order], np.arange(len(texts) + 1))
        fields = [design.columns[order], design.values[order]]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    return map_texts(text_col, encode, "array<struct<column: bigint, value: double>>")


def _to_sparse_matrix(design_rows: pa.ChunkedArray, features: pa.Array) -> SparseMatrix:
    row_entries = design_rows.combine_chunks()
    columns, values = (field.to_numpy() for field in row_entries.flatten().flatten())
    rows = pc.list_parent_indices(row_entries).to_numpy()
    return SparseMatrix(rows, columns, values, (len(row_entries), len(features) + 2))
