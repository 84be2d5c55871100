"""Weakly supervised PII span classifier, trained without manual labels.

Regex, gazetteer and context labelers vote on candidate spans. A label model estimates labeler
reliabilities from the votes on the full corpus and converts the votes into soft labels, which are
used to train a logistic classifier. The predicted spans supplement the rule-based base spans.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geopanel.llm.batches import map_texts
from geopanel.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from geopanel.llm.pii.candidates import find_candidates
from geopanel.llm.pii.kinds import ENTITY_TYPES, EntityType
from geopanel.llm.pii.label_model import aggregate_votes
from geopanel.llm.sampling import balanced_sample
from geopanel.storage import checkpoint

# High enough that a single vote only passes if other labelers have corroborated that labeler.
THRESHOLD = 0.7
MAX_EXAMPLES = 10_000

_L2_PENALTY = 0.05
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, votes: array<int>, features: array<int>>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean, score: double>>"


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``, with its classifier ``score``."""

    kind: str
    start: int
    end: int
    is_base: bool
    score: float


@dataclass(frozen=True)
class SpanModel:
    """Labeler ``reliabilities`` per entity type and classifier ``weights`` per feature."""

    kinds: Sequence[EntityType]
    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[int, float]
    threshold: float = THRESHOLD

    def spans(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield each text's base spans and spans meeting the threshold, in (kind, start) order."""
        for candidates in find_candidates(texts, self.kinds):
            scored_spans = (
                Span(
                    entity_type.name,
                    start,
                    end,
                    entity_type.is_base,
                    self._score(features),
                )
                for entity_type, start, end, _, features in candidates
            )
            yield [
                span
                for span in scored_spans
                if span.is_base or span.score >= self.threshold
            ]

    def _score(self, features: Sequence[int]) -> float:
        return float(
            sigmoid(sum(self.weights.get(feature, 0.0) for feature in features))
        )


def fit_span_model(
    documents: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    max_examples: int = MAX_EXAMPLES,
    threshold: float = THRESHOLD,
) -> SpanModel:
    """Estimate labeler reliabilities on the full ``text`` of every row and train the classifier.

    Training uses up to ``max_examples`` distinct candidates, balanced across entity types and vote
    patterns. An entity type with no candidates (e.g. in an empty table) is not learned, so only its
    base spans are detected.
    """
    pattern_columns = ["kind", "votes"]
    candidate_counts = checkpoint(
        _extract_candidate_votes(documents, entity_types)
        .groupBy(*pattern_columns, "features")
        .count()
    )
    # Safe to collect: the number of vote patterns is bounded by the labeler count.
    patterns = sorted(
        candidate_counts.groupBy(*pattern_columns)
        .agg(F.sum("count").alias("count"))
        .collect()
    )
    reliabilities, soft_labels = {}, {}
    for entity_type in entity_types:
        entity_patterns = [row for row in patterns if row.kind == entity_type.name]
        votes = np.array([row.votes for row in entity_patterns]).reshape(
            len(entity_patterns), len(entity_type.labelers)
        )
        result = aggregate_votes(
            votes, np.array([row["count"] for row in entity_patterns])
        )
        reliabilities[entity_type.name] = dict(
            zip(entity_type.labelers, result.reliabilities.tolist())
        )
        soft_labels.update(
            zip(
                ((entity_type.name, *row.votes) for row in entity_patterns),
                result.soft_labels,
            )
        )

    training_sample = balanced_sample(
        candidate_counts, pattern_columns, "features", max_examples
    )
    weights = _train_classifier(sorted(training_sample.collect()), soft_labels)
    return SpanModel(entity_types, reliabilities, weights, threshold)


def with_pii_spans(
    documents: DataFrame, model: SpanModel, output_column: str = "spans"
) -> DataFrame:
    """Add an array column with a ``Span`` for each PII match in the full ``text``.

    Spans are sorted by kind, then start; spans of different kinds may overlap. Null or empty texts
    have no spans. An existing ``output_column`` is replaced; all rows and other columns are kept.
    """
    field_types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64()]
    spans_type = pa.list_(pa.struct(zip(Span._fields, field_types)))

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.spans(texts)), spans_type)

    return documents.withColumn(
        output_column, map_texts("text", detect_spans, _SPANS_SCHEMA)
    )


def mask_pii(
    documents: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows.

    Overlapping spans are merged into one placeholder with the first span's entity type. If present,
    ``length_column`` is set to the new length. Rows without PII, including null texts, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, model.spans(texts))
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked_texts, pa.string())

    updates = {"text": F.col("masked")}
    if length_column in documents.columns:
        updates[length_column] = F.length("masked")
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, F.coalesce(value, F.col("row")[name]))
    masked_column = map_texts("text", mask_batch, "string").alias("masked")
    masked_df = documents.select(F.struct("*").alias("row"), masked_column)
    return masked_df.select(row.alias("row")).select("row.*")


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _extract_candidate_votes(
    documents: DataFrame, entity_types: Sequence[EntityType]
) -> DataFrame:
    int_list_type = pa.list_(pa.int32())
    candidates_type = pa.list_(
        pa.struct(
            {"kind": pa.string(), "votes": int_list_type, "features": int_list_type}
        )
    )

    def extract_votes(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (candidate.kind.name, candidate.votes, candidate.features)
                for candidate in candidates
            ]
            for candidates in find_candidates(texts, entity_types)
        ]
        return pa.array(rows, candidates_type)

    document_votes = documents.select(
        map_texts("text", extract_votes, _CANDIDATES_SCHEMA).alias("voted")
    )
    return document_votes.select(F.inline("voted"))


def _train_classifier(
    examples: Sequence[Row], soft_labels: Mapping[tuple, float]
) -> dict[int, float]:
    targets = np.array([soft_labels[row.kind, *row.votes] for row in examples])
    feature_hashes = np.fromiter(
        chain.from_iterable(row.features for row in examples), np.int64
    )
    unique_hashes, column_indices = np.unique(feature_hashes, return_inverse=True)
    row_indices = np.arange(len(examples)).repeat(
        [len(row.features) for row in examples]
    )
    features = SparseMatrix(
        row_indices,
        column_indices,
        np.ones(len(row_indices)),
        (len(examples), len(unique_hashes)),
    )
    weights = fit_logistic(features, targets, lambda weights: _L2_PENALTY * weights)
    return dict(zip(unique_hashes.tolist(), weights.tolist()))
