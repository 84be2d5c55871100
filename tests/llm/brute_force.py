"""Brute-force reference implementations of the corpus operators, for small inputs."""

import fnmatch
import hashlib
import math
import re
from itertools import combinations

import numpy as np
import xxhash
import zstandard
from tokenizers import Tokenizer

from geopanel.llm.tokenization import default_vocabulary_path
from tests.brute_force import components
from tests.support import sort_rows


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return {
        vertex: component_id
        for vertex, component_id, _ in components(fingerprints, edges)
    }


def overlaps(document: str | None, item: str | None) -> bool:
    """Return whether 13 words match in an aligned 16-word window, or most of a shorter item."""
    normalized = (
        re.sub("([ぁ-ヿ一-鿿])", r" \1 ", (text or "").lower())
        for text in (document, item)
    )
    doc_words, item_words = (re.findall(r"[^\W_]+", text) for text in normalized)
    if not (doc_words and item_words):
        return False
    min_matches = (
        13
        if len(item_words) >= 16
        else len(item_words) - max(0, len(item_words) - 7) // 3
    )
    matches = np.array(doc_words)[:, None] == np.array(item_words)
    diagonals = (
        matches.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    return any(
        np.convolve(diagonal, np.ones(16)).max() >= min_matches
        for diagonal in diagonals
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        doubled = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            16 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def token_ids(
    texts: list[str | None], vocabulary_path: str | None = None
) -> list[list[int]]:
    """Tokenize each text in full and append the separator token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path or default_vocabulary_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def packed_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted bin loads after pairing large items and packing the rest best-fit decreasing."""
    pending = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while pending:
        loads.append(pending.pop())
        paired_length = max(
            (size for size in pending if loads[-1] + size <= capacity), default=0
        )
        if paired_length:
            pending.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (size for size in lengths if 3 * size <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def nearest(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> list[tuple]:
    """Return the top ``k`` neighbors by dot product as ``(query_id, rank, vec_id, score)``."""
    rows = []
    for query_id in queries:
        scores = {
            vec_id: float(np.dot(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_k = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def shingle_set(text: str | None, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    return {tuple(words[start : start + shingle_words]) for start in starts}


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    """Group texts by Jaccard similarity and return ``(doc_id, n_shingles, component_id, kept)``."""
    shingles = {
        doc_id: shingle_set(text, shingle_words) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id, _ in components(shingles, edges)
    )


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields: object) -> str:
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's inclusion proof as (position, siblings) per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // span, arity)
            proof.append((pos, groups[group_idx][:pos] + groups[group_idx][pos + 1 :]))
        nodes, span = [sha256(*group) for group in groups], span * arity
    return nodes[0], proofs


def merkle_manifest(rows: list[tuple], arity: int = 2) -> tuple[str, list[tuple]]:
    """Return the root and (id, leaf, subroot, proof) entries for (id, source, lang, ...) rows."""
    langs = [lang for (lang,) in sort_rows({(row[2],) for row in rows})]
    groups = [
        sort_rows((row[0], leaf(*row)) for row in rows if row[2] == lang)
        for lang in langs
    ]
    trees = [merkle_tree([digest for _, digest in group], arity) for group in groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    return root, [
        (*member, subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for member, proof in zip(group, proofs)
    ]


def hard_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    """Mine hard negatives from valid (id, label, embedding) rows with default limits and bounds."""
    quantized = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    triplets = []
    for anchor, (label, vector) in {
        k: rest for k, *rest in sorted(quantized) if k in anchors
    }.items():
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, other_label, other_vector in quantized
            if vec_id != anchor
        )
        for pos_score, pos_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label
            ]
            hard_negs = [
                neg
                for neg in negatives
                if 30 * pos_score <= 100 * neg[1] <= 90 * pos_score
            ][:10]
            triplets += [
                (anchor, pos_id, i, vec_id, pos_score, s)
                for i, (vec_id, s) in enumerate(hard_negs, 1)
            ]
    return sorted(triplets)


def quality(text: str, model) -> float:
    """Score text with the model's dictionaries and linear fit, never reusing a compressor."""

    def compressed_size(data: bytes, dictionary: bytes) -> int:
        frame_options = {"write_dict_id": False, "write_content_size": False}
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(3, zstd_dict, **frame_options).compress(data)
        )

    data, savings = text.encode(), []
    for pair in model.pairs:
        chunks = re.findall(b"(?s).{1,256}", data)
        bad_size, good_size = (
            sum(compressed_size(chunk, dictionary) for chunk in chunks)
            for dictionary in (pair.bad, pair.good)
        )
        savings.append((bad_size - good_size) / len(data))
    length_weight = (1 + 50 / len(data.strip())) ** -2
    novelty = min(1, 4 * compressed_size(data, b"") / len(data))
    linear_score = model.slope * np.mean(savings) + model.intercept
    logit_shift = np.average(
        [linear_score, -model.repetition_cost], weights=[novelty, 1 - novelty]
    )
    return 1 / (1 + math.exp(-model.base - length_weight * logit_shift))


def toxicity_design(texts: list[str], features: list[str]) -> np.ndarray:
    """Build a design matrix of log1p word and wildcard stem counts, log length and an intercept."""

    def featurize(text: str) -> list[float]:
        words = re.findall(r"[^\W_]+", text.lower())
        counts = [len(fnmatch.filter(words, feature)) for feature in features]
        return [*np.log1p(counts), math.log(max(1, len(text.encode()) / 1_000)), 1]

    return np.array([featurize(text) for text in texts])


def toxicity_weights(
    design: np.ndarray, labels: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Minimize log loss, L1, L2 and the mean squared ``deltas @ weights`` by coordinate descent."""
    penalty = 2 * len(labels) * deltas.T @ deltas / len(deltas) + 0.02 * np.eye(
        len(design.T)
    )
    weights = np.zeros(len(design.T))
    n_words = len(design.T) - 2
    for _ in range(1_500):
        for j, column in enumerate(design.T):
            probs = 1 / (1 + np.exp(-design @ weights))
            gradient = (
                column @ (probs - labels) + penalty[j] @ weights + 0.3 * (j < n_words)
            )
            curvature = column**2 @ (probs * (1 - probs)) + penalty[j, j]
            weights[j] -= np.clip(gradient / curvature, -1, 1)
            weights[j] = max(weights[j], 0) if j < n_words else weights[j]
    return weights


def soft_labels(votes: np.ndarray) -> np.ndarray:
    """Estimate Dawid-Skene soft labels per row. Rows with no positive vote are non-toxic."""
    has_positive_vote = (votes > 0).any(axis=1)
    labels = 0.1 * has_positive_vote + 0.8 * (votes.sum(axis=1) > 0)
    for _ in range(500):
        joint = []
        for weights in (1 - labels, labels):
            likelihoods = [
                np.bincount(column + 1, weights, 3)[column + 1] / weights.sum()
                for column in votes.T
            ]
            joint.append(weights.sum() * np.prod(likelihoods, axis=0))
        labels = has_positive_vote * joint[1] / (joint[0] + joint[1])
    return labels
