"""Best-fit bin packing of documents into training sequences, pairing the large pieces first.

A sequence can hold at most two pieces longer than a third of its capacity, so these are paired
greedily. The smaller pieces are then placed by best-fit decreasing. Pieces of equal length are
interchangeable, so the packing is planned from a histogram of lengths. The plan covers the whole
corpus, but its size is bounded by the capacity alone.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import map_texts
from geopanel.llm.intervals import join_intervals
from geopanel.llm.tokenization import default_vocabulary_path, make_shared_encoder
from geopanel.operators.ranking import number_rows
from geopanel.storage import materialize_as_parquet

CAPACITY = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, ``each`` per sequence.

    It covers ``count`` pieces starting at ``first``, a 1-based position among all pieces sorted by
    descending length.
    """

    first: int
    count: int
    each: int
    first_sequence: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = CAPACITY,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append the separator, and split only if it exceeds ``capacity``.

    Returns ``doc_id``, a 0-based ``piece``, its ``start`` in the document, ``length`` and the token
    ``ids`` as little-endian uint32. A null or empty text yields one piece containing the separator.
    Duplicate rows and rows with null ids are processed normally. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encode = make_shared_encoder(
        documents.sparkSession, vocabulary_path or default_vocabulary_path()
    )

    def encode_and_split(texts: pa.Array) -> pa.Array:
        return _split_token_ids(encode(texts), capacity, separator_id)

    pieces = map_texts("text", encode_and_split, "array<binary>")
    return (
        documents.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"octet_length(ids) div {_TOKEN_ID_DTYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id``, contiguous from 0, and its ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Equal-length
    pieces are placed in ``doc_id`` and ``piece`` order, and duplicate rows are placed separately.
    Empty input returns no rows. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and other columns are preserved.
    """
    materialized = materialize_as_parquet(
        pieces.select(
            F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )
    sizes = materialized.select("row_id", "row.doc_id", "row.piece", "row.length")
    # Map out-of-range lengths to 0, which keeps the histogram bounded and makes plan_packing raise.
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    plan = plan_packing(dict(sizes.groupBy(length).count().collect()), capacity)

    longest_first = number_rows(sizes, [F.desc("length"), "doc_id", "piece", "row_id"])
    assignments = join_intervals(
        longest_first, "pos", plan, Placement._fields
    ).selectExpr(
        "row_id",
        "first_sequence + (pos - first) div each AS sequence_id",
        "first_offset + (pos - first) % each * length AS offset",
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    # A shuffle hash join built on the narrow side avoids sorting the token data.
    joined = materialized.join(assignments.hint("shuffle_hash"), "row_id")
    return joined.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold 1 to {capacity} tokens")
    packer = _Packer(histogram, capacity)
    packer.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


class _Packer:
    """Packs whole runs of sequences at once, so runtime does not grow with the piece counts."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(histogram)
        self._end, end = {}, 1
        for length in sorted(histogram, reverse=True):
            end += histogram[length]
            self._end[length] = end
        # Sorted by remaining capacity. The last run holds the sequences that are still empty.
        self._runs = [_SequenceRun(capacity, 0, end)]

    def match(self, lengths: list[int]) -> None:
        """Repeatedly pair the longest remaining piece with the longest one that fits alongside it.

        ``lengths`` must be sorted in ascending order.
        """
        while lengths:
            longest = lengths[-1]
            n_fitting = bisect_right(lengths, self._capacity - longest)
            if n_fitting == len(lengths) and self._left[longest] == 1:
                n_fitting -= 1
            pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            count = min(self._left[length] // pair.count(length) for length in pair)
            run = self._take(len(self._runs) - 1, count)
            for length in pair:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of ``length`` in the fullest sequence that can fit it."""
        while remaining := self._left[length]:
            run_index = bisect_left(self._runs, (length,))
            per_sequence = min(self._runs[run_index].gap // length, remaining)
            run = self._take(run_index, remaining // per_sequence)
            insort(self._runs, self._fill(run, length, per_sequence))

    def _take(self, index: int, max_count: int) -> _SequenceRun:
        run = self._runs[index]
        if max_count >= run.count:
            return self._runs.pop(index)
        self._runs[index] = _SequenceRun(
            run.gap, run.first + max_count, run.count - max_count
        )
        return run._replace(count=max_count)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first = self._end[length] - self._left[length]
        count = per_sequence * run.count
        self.placements.append(
            Placement(first, count, per_sequence, run.first, self._capacity - run.gap)
        )
        self._left[length] -= count
        return run._replace(gap=run.gap - per_sequence * length)


def _split_token_ids(
    id_lists: pa.ListArray, capacity: int, separator_id: int
) -> pa.Array:
    separator = np.array(separator_id, _TOKEN_ID_DTYPE).tobytes()
    step = capacity * _TOKEN_ID_DTYPE.itemsize
    pieces = []
    for ids in id_lists.to_numpy(zero_copy_only=False):
        data = ids.astype(_TOKEN_ID_DTYPE, copy=False).tobytes() + separator
        pieces.append(
            [data[start : start + step] for start in range(0, len(data), step)]
        )
    return pa.array(pieces, pa.list_(pa.binary()))
