"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets."""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import map_texts, sanitize_text
from geopanel.llm.matrices import as_lists
from geopanel.llm.minhash.banding import (
    FALSE_NEGATIVE_RATE,
    Banding,
    find_candidate_groups,
)
from geopanel.llm.minhash.shingles import Similarity
from geopanel.llm.minhash.verification import verified_components
from geopanel.operators.skew import broadcast_if_small, lookup_join, spread
from geopanel.storage import materialize_as_parquet, checkpoint

DEFAULT_SIMILARITY = Similarity()

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, halves: array<bigint>>"


def find_similar_groups(
    documents: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    max_miss_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    Every match is verified on the full shingle sets of the untruncated texts. A pair exactly at the
    threshold matches, and is missed with probability at most ``max_miss_rate``; more similar pairs
    are missed far less often. Identical sets are deduplicated first, so copies are never compared.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows are preserved,
    and a shared id does not connect different texts. A row with a null id creates no edges and is
    not kept: it gets the component of rows with the same set, or null if there are none. Empty
    input gives empty output. Other columns are ignored.
    """
    banding = Banding.for_threshold(similarity.percent / 100, max_miss_rate)
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = docs.withColumn("sketch", _compute_sketch(similarity, banding))
    sketches = checkpoint(sketches.select("doc_id", "text_hash", "sketch.*"))
    sets = spread(_deduplicate_shingle_sets(sketches), "digest")
    sets = checkpoint(sets.withColumn("id", F.monotonically_increasing_id()))
    members = checkpoint(find_candidate_groups(sets))
    components = verified_components(
        members, _get_candidate_texts(members, sets, docs), similarity
    )

    # Most documents have no duplicates or candidates, so leave them out of the lookup.
    clustered = checkpoint(
        sets.join(components, "id", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr("digest", "doc_id", "coalesce(component, id) AS component")
    )
    min_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("leader"))
    lookup = lookup_join(clustered, min_ids, ["component"], by=["digest"]).select(
        "digest", "leader"
    )
    return (
        lookup_join(
            sketches.drop("halves"), lookup, ["digest"], by=["doc_id"], how="left"
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(leader, doc_id) AS component_id")
        .withColumn("kept", F.expr("coalesce(doc_id = component_id, false)"))
    )


def _compute_sketch(similarity: Similarity, banding: Banding) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        half_keys = as_lists(banding.halves(sets))
        return pa.StructArray.from_arrays(
            [sizes, digests, half_keys], ["n_shingles", "digest", "halves"]
        )

    return map_texts("text", sketch_batch, _SKETCH_SCHEMA)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the row with the lowest non-null id per non-empty set, with the set's ``n_rows``."""
    min_row = "min(if(isnull(doc_id), NULL, struct(doc_id, text_hash, n_shingles, halves))) AS first"
    grouped = sketches.filter("n_shingles > 0").groupBy("digest")
    sets = grouped.agg(F.expr(min_row), F.expr("count(*) AS n_rows")).filter(
        "first IS NOT NULL"
    )
    return sets.select("digest", "n_rows", "first.*")


def _get_candidate_texts(
    members: DataFrame, sets: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return one text for each set in a candidate group. Other texts are no longer needed."""
    lookup = sets.join(members, "id", "left_semi").select(
        "doc_id", "text_hash", "id", "n_shingles"
    )
    matched = docs.join(broadcast_if_small(lookup), ["doc_id", "text_hash"])
    texts = materialize_as_parquet(
        matched.select("id", "n_shingles", sanitize_text("text").alias("text"))
    )
    has_duplicates = texts.selectExpr("count(*) > count(DISTINCT id)").first()[0]
    return (
        materialize_as_parquet(texts.dropDuplicates(["id"]))
        if has_duplicates
        else texts
    )
