"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference
in compressed size per input byte is converted to a probability by logistic calibration on held-out
examples. Two-fold cross-fitting uses every label for both steps: each fold trains a dictionary pair
that is calibrated on the other fold, and scoring averages the savings of both pairs.

Texts are compressed in short chunks so that all parts of a long text are weighted equally, since a
dictionary only helps until the compressor has built up history from the text itself. Calibration
also accounts for confidence: scores of short texts shrink towards the base rate of good examples.
Repetition is discounted from the size difference and gets a learned, non-positive weight.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import as_utf8, map_texts
from geopanel.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from geopanel.llm.sampling import sample_labelled_texts

MAX_EXAMPLES = 10_000
DICTIONARY_BYTES = 256 << 10
MAX_CHUNKS = 16_000
CHUNK_BYTES = 256

_COMPRESSION_LEVEL = 3
# Dictionary segment size (k) and the match size used to select segments (d), in bytes.
_SEGMENT_BYTES, _MATCH_BYTES = 200, 8
# Minimums accepted by the zstandard dictionary trainer.
_MIN_DICTIONARY_BYTES, _MIN_SAMPLES = 1_024, 8
# Text length in bytes at which the length confidence is 0.25.
_SHORT_BYTES = 50
# Upper bound on the compression ratio of unchunked prose. Higher ratios indicate repetition.
_PROSE_RATIO = 4
_CALIBRATION_PENALTY = 0.02


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of zstandard dictionaries, trained on bad and good text respectively."""

    bad: bytes = b""
    good: bytes = b""

    @classmethod
    def train(
        cls, bad_chunks: list[bytes], good_chunks: list[bytes], max_bytes: int
    ) -> Self:
        """Train both dictionaries at a size the smaller class can fill, to avoid size bias."""
        chunks_by_class = bad_chunks, good_chunks
        available_bytes = min(sum(map(len, chunks)) for chunks in chunks_by_class)
        size = max(_MIN_DICTIONARY_BYTES, min(available_bytes // 2, max_bytes))
        settings = {
            "k": _SEGMENT_BYTES,
            "d": _MATCH_BYTES,
            "level": _COMPRESSION_LEVEL,
            "split_point": 1.0,
        }
        samples = (
            chunks * math.ceil(_MIN_SAMPLES / len(chunks)) for chunks in chunks_by_class
        )
        return cls(
            *(
                zstandard.train_dictionary(size, s, **settings).as_bytes()
                for s in samples
            )
        )

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the bytes saved per input byte by using the good dictionary over the bad one."""
        bad_compressor = _make_compressor(self.bad)
        good_compressor = _make_compressor(self.good)
        savings = (
            (
                _chunked_compressed_size(text, bad_compressor)
                - _chunked_compressed_size(text, good_compressor)
            )
            / max(1, len(text))
            for text in as_utf8(texts)
        )
        return pa.array(savings, pa.float64())


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs and the coefficients that adjust the ``base`` log odds by mean savings."""

    pairs: Sequence[CompressionDictionaries]
    base: float
    slope: float = 0.0
    intercept: float = 0.0
    repetition_cost: float = 0.0

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        savings = np.mean(
            [pair.savings(texts).to_numpy() for pair in self.pairs], axis=0
        )
        confidence = _length_confidence(texts).to_numpy()
        non_repetition = _non_repetition_ratio(texts).to_numpy()
        linear_term = self.slope * savings + self.intercept
        log_odds = self.base + confidence * (
            non_repetition * linear_term - (1 - non_repetition) * self.repetition_cost
        )
        return pa.array(np.where(confidence > 0, sigmoid(log_odds), 0.0))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_chunks: int = MAX_CHUNKS,
) -> QualityModel:
    """Fit the model on up to ``max_examples`` documents with a ``label`` of 1 (good) or 0 (bad).

    Each dictionary is trained on up to ``max_chunks`` uniformly sampled chunks, which limits the
    text collected to the driver. Blank examples are ignored. If either class has fewer than two
    distinct texts, the model predicts the fraction of good examples, or 1 if there are no examples.
    """
    examples = sample_labelled_texts(documents, labels, max_examples)
    examples = examples.filter(F.col("text").rlike(r"\S")).withColumn(
        "draw", F.xxhash64("text")
    )
    labelled_hashes = examples.select("label", "draw").collect()
    bad_hashes, good_hashes = (
        sorted(
            text_hash for label, text_hash in labelled_hashes if label == target_label
        )
        for target_label in (0, 1)
    )
    if min(len(bad_hashes), len(good_hashes)) < 2:
        with np.errstate(divide="ignore"):
            log_odds = (
                np.log(len(good_hashes) / len(bad_hashes)) if bad_hashes else np.inf
            )
        return QualityModel([CompressionDictionaries()], log_odds)

    median_hash = F.when(
        F.col("label") == 1, good_hashes[len(good_hashes) // 2]
    ).otherwise(bad_hashes[len(bad_hashes) // 2])
    folds = examples.filter(F.col("draw") < median_hash), examples.filter(
        F.col("draw") >= median_hash
    )
    chunks_by_fold = (
        [_sample_chunks(fold, label, max_chunks) for label in (0, 1)] for fold in folds
    )
    pairs = [
        CompressionDictionaries.train(*chunks_by_class, dictionary_bytes)
        for chunks_by_class in chunks_by_fold
    ]
    return _calibrate_model(pairs, unseen=folds[::-1])


def with_quality(
    documents: DataFrame, model: QualityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace ``output_column`` with the probability that the full ``text`` is good.

    The score depends only on the text, so duplicates score the same. Null, empty and blank texts
    have no training value and score 0. All rows and other columns are unchanged.
    """
    return documents.withColumn(output_column, map_texts("text", model.score, "double"))


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    )


def _chunked_compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        text[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(text), CHUNK_BYTES)
    )
    return sum(map(len, map(compressor.compress, chunks)))


def _sample_chunks(examples: DataFrame, label: int, max_chunks: int) -> list[bytes]:
    chunks = (
        examples.filter(F.col("label") == label)
        .selectExpr("draw", "CAST(text AS binary) AS data")
        .selectExpr(
            "*", f"explode(sequence(1, length(data) + 1, {CHUNK_BYTES})) AS start"
        )
        .selectExpr(
            "xxhash64(draw, start) AS draw",
            f"substr(data, start, {CHUNK_BYTES}) AS chunk",
        )
        .filter("length(chunk) > 0")
    )
    return [
        bytes(row.chunk) for row in chunks.orderBy("draw").limit(max_chunks).collect()
    ]


def _length_confidence(texts: pa.Array) -> pa.Array:
    """Weight texts from 0 (blank) towards 1 (long), as frame overhead dominates very short ones."""
    lengths = np.array([len(text.strip()) for text in as_utf8(texts)], float)
    return pa.array((lengths / (lengths + _SHORT_BYTES)) ** 2)


def _non_repetition_ratio(texts: pa.Array) -> pa.Array:
    """Estimate the non-repeated fraction of each full text, since chunking hides repetition."""
    compress = _make_compressor(b"").compress
    ratios = (
        _PROSE_RATIO * len(compress(text)) / max(1, len(text))
        for text in as_utf8(texts)
    )
    return pa.array((min(1.0, ratio) for ratio in ratios), pa.float64())


def _calibrate_model(
    pairs: Sequence[CompressionDictionaries], unseen: Sequence[DataFrame]
) -> QualityModel:
    metric_rows = []
    for pair, examples in zip(pairs, unseen):
        metric_columns = (
            map_texts("text", metric, "double")
            for metric in (pair.savings, _length_confidence, _non_repetition_ratio)
        )
        metric_rows += examples.select(*metric_columns, "label").collect()
    savings, confidence, non_repetition, labels = np.array(sorted(metric_rows), float).T
    mean, scale = savings.mean(), savings.std() + 1e-6
    features = np.c_[
        non_repetition * (savings - mean) / scale, non_repetition, non_repetition - 1
    ]
    base_log_odds = math.log(labels.mean() / (1 - labels.mean()))
    slope, intercept, repetition_cost = fit_logistic(
        SparseMatrix.of_dense(confidence[:, None] * features),
        labels,
        lambda weights: _CALIBRATION_PENALTY * weights,
        # Pure repetition should not score above 0.5, even if no labelled example is repetitive.
        lowest=np.array([-np.inf, -np.inf, max(0.0, base_log_odds)]),
        offset=base_log_odds,
    )
    unscaled_coefficients = slope / scale, intercept - slope * mean / scale
    return QualityModel(pairs, base_log_odds, *unscaled_coefficients, repetition_cost)
