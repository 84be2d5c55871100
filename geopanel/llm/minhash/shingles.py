"""Word shingling, and clustering of a block of shingle sets by Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from geopanel.llm.batches import as_utf8

# Multiplying by an odd constant with well-mixed bits scrambles a 64-bit value without collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` on shingles of ``shingle_words`` words.

    Texts are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than a
    shingle yields one shingle, and a text without words yields none. Shingles are 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each full text."""
        words, offsets = _word_hashes(texts)
        shingles = _shingle_hashes(words, self.shingle_words)
        return [
            (
                _distinct(shingles[start : stop - self.shingle_words + 1])
                if stop - start >= self.shingle_words
                else _shingle_hashes(words[start:stop], max(1, stop - start))
            )
            for start, stop in pairwise(offsets.tolist())
        ]

    def lowest_linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        All pairs are compared, so the number of sets must be bounded.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        intersections = _intersection_sizes(sets, sizes)
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        labels = np.full(len(sets), -1)
        for root in range(len(sets)):
            frontier = [root] if labels[root] < 0 else []
            while len(frontier):
                labels[frontier] = root
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes of all texts and the offsets that delimit each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_utf8(encoded.dictionary)), np.uint64
    )
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = np.r_[0, words.value_lengths().to_numpy().cumsum()]
    return hashes[np.delete(codes, blanks)], offsets - np.searchsorted(blanks, offsets)


def _shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + words[offset : offset + len(hashes)])
    return hashes


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as a product of incidence matrices.

    Shingles found in only one set are skipped, and shingles found in exactly the same sets share
    one weighted column. Matrix width therefore scales with the number of edits and shared passages
    rather than with text length.
    """
    set_ids = np.arange(len(sets)).repeat(sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_hashes = np.random.default_rng(0).integers(
        1 << 64, size=len(sets), dtype=np.uint64
    )
    membership_hashes = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(membership_hashes, shingle_ids, set_hashes[set_ids])
    shingle_to_column = np.full(len(doc_freqs), -1)
    _, shingle_to_column[doc_freqs > 1], weights = np.unique(
        membership_hashes[doc_freqs > 1], return_inverse=True, return_counts=True
    )

    columns = shingle_to_column[shingle_ids]
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros((len(sets), len(batch_weights)))
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence * batch_weights) @ incidence.T
    return intersections
