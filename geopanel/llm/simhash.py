"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of each.
Every distinct fingerprint therefore emits all variants in its half-radius Hamming ball, and a
shuffle co-locates equal variants. There are no false negatives.

A variant's shuffle key is its 64 bits XOR-folded down to a few. Flipping two bits flips at most two
bits of the key, so the 2,081 variants of the default ball map to only a few dozen keys. One row is
shuffled per fingerprint and key, then expanded into its variants after the shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import as_utf8, map_texts
from geopanel.operators.graph.components import connected_components
from geopanel.operators.graph.structure import Graph
from geopanel.operators.skew import broadcast_if_small, lookup_join, spread
from geopanel.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Target number of variants per bucket. Determines the number of bits in the shuffle key.
BUCKET_VARIANTS = 1 << 21

_MIN_KEY_BITS = 3
_SHINGLE_BATCH_SIZE = 1 << 15
# Multiplicative hashing by an odd, well-mixed constant is collision-free on 64-bit values.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text: the bits set in over half its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words hash to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in as_utf8(texts)], pa.int64()
        )

    return map_texts(text, hash_batch, "bigint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated first, so exact
    duplicates never generate pairs.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, and a shared id does not connect different texts. A row with a null id adds no edges:
    it takes the component of other rows with its fingerprint, or null if there are none. Empty
    input gives empty output. Other columns are ignored.
    """
    groups = _with_representatives(
        documents, documents["doc_id"], shingle_words, max_distance
    )
    return groups.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Different texts with the same id are evaluated independently, and the text hash breaks ties
    within a group. Rows with the same id and text are deduplicated. Null-id rows are always kept.
    """
    doc_id = documents["doc_id"]
    text_hash = F.xxhash64(documents["text"])
    member = F.when(
        doc_id.isNotNull(), F.struct(doc_id.alias("id"), text_hash.alias("text_hash"))
    )
    groups = _with_representatives(documents, member, shingle_words, max_distance)
    member_counts = groups.selectExpr("member.*", "member = leader AS leads")
    member_counts = member_counts.groupBy("id", "text_hash", "leads").count()
    duplicate_keys = broadcast_if_small(
        member_counts.filter("NOT leads OR count > 1").drop("count")
    )

    join_condition = (doc_id == duplicate_keys["id"]) & (
        text_hash == duplicate_keys["text_hash"]
    )
    unique_docs = documents.join(duplicate_keys, join_condition, "left_anti")
    duplicated_representatives = duplicate_keys.filter("leads")
    if duplicated_representatives.isEmpty():
        return unique_docs
    exact_duplicates = documents.join(
        duplicated_representatives, join_condition, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def hamming_ball_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct ``src``, ``dst`` edges with the same connectivity as all matching pairs.

    ``fingerprints`` must contain distinct ``fingerprint`` values, each with an ``id``. A bucket
    emits fewer edges than it has input rows, regardless of density. Buckets skewed by a dense
    cluster are split across several tasks, each of which expands its own subset of the variants.
    """
    radius = math.ceil(max_distance / 2)
    n_variants = fingerprints.count() * sum(
        math.comb(64, flips) for flips in range(radius + 1)
    )
    key_bits = max(_MIN_KEY_BITS, (n_variants // BUCKET_VARIANTS).bit_length())
    masks_by_key = _hamming_masks_by_key(radius, key_bits)

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _bucket_edges(bucket, masks_by_key, max_distance)

    xor_fold = " ^ ".join(
        f"(fingerprint >>> {shift})" for shift in range(0, 64, key_bits)
    )
    base_key = f"({xor_fold}) & {(1 << key_bits) - 1} AS home"
    keyed = fingerprints.selectExpr("id", "fingerprint", base_key)
    deltas = ", ".join(
        f"({delta}L, {len(masks)})" for delta, masks in masks_by_key.items()
    )
    deltas_expr = f"inline(array({deltas})) AS (key_change, n_masks)"
    bucket = F.expr("home ^ key_change AS bucket")
    n_parts = F.expr(f"ceil(sum(count * n_masks) / {2 * BUCKET_VARIANTS}) AS n_parts")
    sizes = (
        keyed.groupBy("home")
        .count()
        .selectExpr("*", deltas_expr)
        .groupBy(bucket)
        .agg(n_parts)
    )

    probes = keyed.selectExpr("*", deltas_expr).select(
        "id", "fingerprint", "key_change", bucket
    )
    probes = lookup_join(
        probes, sizes.filter("n_parts > 1"), ["bucket"], by=["id"], how="left"
    )
    probes = probes.fillna(1, "n_parts").selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS part"
    )
    sub_buckets = spread(probes, "bucket", "part").groupBy("bucket", "part")
    return sub_buckets.applyInArrow(find_edges, "src bigint, dst bigint").distinct()


def _with_representatives(
    documents: DataFrame, member: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member``, ``fingerprint`` and ``leader`` (its group's smallest member).

    Fingerprints are used as the graph vertices because ids may not be unique.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprinted = checkpoint(
        documents.select(member.alias("member"), fingerprint_col)
    )
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint")
        .agg(F.expr("min(member) AS least"), F.expr("count(*) AS n_rows"))
        .filter("least IS NOT NULL")
    ).withColumn("id", F.col("fingerprint"))
    edges = checkpoint(hamming_ball_edges(distinct_fingerprints, max_distance))
    components = connected_components(Graph.from_edges(edges).vertices, edges)
    # Most documents are singletons and need no entry in the lookup table.
    non_singletons = checkpoint(
        distinct_fingerprints.join(components, "id", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "least", "coalesce(component, id) AS component")
    )
    representatives = non_singletons.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    lookup = lookup_join(
        non_singletons, representatives, ["component"], by=["fingerprint"]
    )
    lookup = lookup.select("fingerprint", "leader")
    joined = lookup_join(
        fingerprinted, lookup, ["fingerprint"], by=["member"], how="left"
    )
    return joined.selectExpr(
        "member", "fingerprint", "coalesce(leader, member) AS leader"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _hamming_masks_by_key(radius: int, key_bits: int) -> dict[int, np.ndarray]:
    """Return all masks with up to ``radius`` set bits, grouped by their shuffle key XOR delta."""
    masks = defaultdict(list)
    for n_flips in range(radius + 1):
        for flips in combinations(range(64), n_flips):
            key_delta = reduce(xor, (1 << bit % key_bits for bit in flips), 0)
            masks[key_delta].append(sum(1 << bit for bit in flips))
    return {key_delta: np.array(group, np.uint64) for key_delta, group in masks.items()}


def _bucket_edges(
    bucket: pa.Table, masks_by_key: Mapping[int, np.ndarray], max_distance: int
) -> pa.Table:
    """Expand a bucket's variants, verify collisions and link rows to their component's min id."""
    bucket = bucket.sort_by("id")
    ids = bucket["id"].to_numpy().astype(np.int64)
    key_deltas = bucket["key_change"].to_numpy()
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    part = bucket["part"][0].as_py()
    n_parts = bucket["n_parts"][0].as_py()
    variants, source_rows = [], []
    for key_delta, masks in masks_by_key.items():
        row_indices = np.flatnonzero(key_deltas == key_delta).astype(np.int32)
        for chunk in np.array_split(row_indices, n_parts):
            expanded = (fingerprints[chunk, None] ^ masks).ravel()
            in_part = (
                (expanded * _HASH_MULTIPLIER >> 32) % n_parts == part
                if n_parts > 1
                else slice(None)
            )
            variants.append(expanded[in_part])
            source_rows.append(chunk.repeat(len(masks))[in_part])

    left, right = _colliding_pairs(
        np.concatenate(variants), np.concatenate(source_rows), fingerprints
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    min_ids = ids[_component_labels(len(ids), left[is_match], right[is_match])]
    return pa.table({"src": ids[min_ids != ids], "dst": min_ids[min_ids != ids]})


def _colliding_pairs(
    variants: np.ndarray, owners: np.ndarray, prints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct pairs linking the rows that share a variant to the one nearest that variant.

    ``owners`` holds each variant's source row as an index into the fingerprints in ``prints``.
    Matching fingerprints share a variant halfway between them, and both match the row nearest to
    it. These star graphs therefore give the same connectivity as an all-pairs comparison.
    """
    candidates = _candidate_duplicate_indices(variants)
    variants = variants[candidates]
    owners = owners[candidates].astype(np.int64)
    order = np.lexsort((owners, np.bitwise_count(variants ^ prints[owners]), variants))
    variants, owners = variants[order], owners[order]
    nearest = owners[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique((nearest * len(prints) + owners)[nearest != owners]), len(prints)
    )


def _candidate_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values, with rare false positives.

    Sorting hashes with the index packed into the low bits is several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values * _HASH_MULTIPLIER
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    collisions = np.flatnonzero((packed[1:] ^ packed[:-1]) <= index_mask)
    return packed[np.union1d(collisions, collisions + 1)] & index_mask


def _component_labels(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest node, given ``left`` to ``right`` edges."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return root
