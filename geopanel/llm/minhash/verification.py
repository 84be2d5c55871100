"""Verify matches within candidate groups and find connected components, without enumerating pairs.

Texts are compared in blocks of bounded size, and each block emits fewer edges than it has texts.

1. Assign each text to one block of one candidate group. This connects near-duplicate clusters of
   any size and resolves most groups: their members have all been compared or are all connected.
2. In unresolved groups, compare members of different components, one pair of blocks at a time. In
   an oversized group, skip comparisons within the largest component, and between texts that
   together have too many exclusive shingles, such as pages that only share a template.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.batches import map_texts
from geopanel.llm.minhash.shingles import Similarity
from geopanel.operators.graph.components import connected_components
from geopanel.operators.skew import broadcast_if_small, lookup_join, salted_join, spread
from geopanel.storage import checkpoint

# Target block size: about BLOCK_TEXTS texts, or fewer if they exceed BLOCK_SHINGLES in total.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 19

# One in this many texts is replicated to a second block to connect the blocks of a large group.
_REPRESENTATIVE_SAMPLE_MODULUS = 16
# Number of buckets (grades) used to quantise the dissimilarity that the threshold allows.
_N_GRADES = 32


def verified_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``id`` and its ``component``, from matches between texts sharing a ``pivot``.

    ``members`` has ``pivot`` and ``id``; ``texts`` has ``id``, ``text`` and ``n_shingles``.
    """
    load = f"greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_TEXTS}) AS load"
    members = checkpoint(members.join(texts.selectExpr("id", load), "id"))
    blocks = checkpoint(_assign_primary_blocks(members))
    edges = checkpoint(
        _links(_with_representatives(blocks), ["pivot", "block"], texts, similarity)
    )
    components = _compute_components(texts, edges)

    assignments = blocks.selectExpr("id", "xxhash64(pivot, block) AS home").join(
        components, "id"
    )
    unresolved = checkpoint(_unresolved_members(members.join(assignments, "id")))
    if unresolved.isEmpty():
        return components
    if unresolved.filter("is_crowded").isEmpty():
        tiles = unresolved.selectExpr("*", "0 AS low", "0 AS high")
    else:
        graded = _with_grades(unresolved, texts, similarity)
        tiles = _tiles(checkpoint(graded.filter(F.col("grade") <= _N_GRADES)))
    new_edges = checkpoint(_links(tiles, ["pivot", "low", "high"], texts, similarity))
    return (
        components
        if new_edges.isEmpty()
        else _compute_components(texts, edges.union(new_edges))
    )


def _compute_components(texts: DataFrame, edges: DataFrame) -> DataFrame:
    return checkpoint(
        connected_components(texts.select("id"), edges).select("id", "component")
    )


def _assign_primary_blocks(members: DataFrame) -> DataFrame:
    """Assign each text to its lowest ``pivot`` and hash it to one of that pivot's ``n_blocks``."""
    pivots = members.groupBy("id", "load").agg(F.min("pivot").alias("pivot"))
    sizes = pivots.groupBy("pivot").agg(
        F.expr(f"ceil(sum(load) / {BLOCK_SHINGLES}) AS n_blocks")
    )
    joined = lookup_join(pivots, sizes, ["pivot"], by=["id"])
    return joined.selectExpr(
        "id", "pivot", "n_blocks", "pmod(xxhash64(id), n_blocks) AS block"
    )


def _with_representatives(primary_blocks: DataFrame) -> DataFrame:
    is_representative = (
        f"pmod(xxhash64(id, 'envoy'), {_REPRESENTATIVE_SAMPLE_MODULUS}) = 0"
    )
    secondary_block = (
        f"if({is_representative}, pmod(xxhash64(id, 'abroad'), n_blocks), block)"
    )
    blocks = f"explode(array_distinct(array(block, {secondary_block}))) AS block"
    return primary_blocks.selectExpr("id", "id AS component", "pivot", blocks)


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that may contain undiscovered matches.

    ``is_crowded`` flags oversized groups, which do not fit in one block.
    """
    members = checkpoint(members)
    group_stats = members.groupBy("pivot").agg(
        F.expr("min(component) < max(component) AND min(home) < max(home) AS is_open"),
        F.expr(f"sum(load) > {BLOCK_SHINGLES} AS is_crowded"),
    )
    return lookup_join(
        members, group_stats.filter("is_open").drop("is_open"), ["pivot"], by=["id"]
    )


def _with_grades(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute ``grade`` for all members of groups that overlap an oversized group; others get 0.

    A grade is only a valid bound against texts that were graded together with it.
    """
    overlapping = members.join(
        members.filter("is_crowded").select("id"), "id", "left_semi"
    )
    pivots_to_grade = overlapping.selectExpr("pivot", "true AS is_graded").distinct()
    flagged = checkpoint(
        lookup_join(members, pivots_to_grade, ["pivot"], by=["id"], how="left")
    )
    candidates = flagged.filter("is_graded").select("id", "component").distinct()
    graded = flagged.join(_compute_grades(candidates, texts, similarity), "id", "left")
    return graded.withColumn("grade", F.expr("if(is_graded, grade, 0)"))


def _compute_grades(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Grade each ``id`` by how much of the allowed dissimilarity its exclusive shingles use.

    A shingle is exclusive if it occurs in no other component. Two texts from different components,
    with exclusive-to-shared shingle ratios ``a`` and ``b``, have a similarity of at most
    1 / (1 + a + b). They therefore cannot match if their grades sum to more than ``_N_GRADES``.
    """

    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = [
            shingle_set.view(np.int64) for shingle_set in similarity.shingle_sets(batch)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    shingle_col = F.explode(map_texts("text", compute_shingles, "array<bigint>")).alias(
        "shingle"
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "id")
    shingles = checkpoint(candidate_texts.select("id", "component", shingle_col))
    flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    flagged = salted_join(shingles, flags.hint("merge"), ["shingle"], by=["id"])
    numerator = f"count_if(NOT is_shared) * {similarity.percent * _N_GRADES}"
    denominator = f"greatest(1, count_if(is_shared) * {100 - similarity.percent})"
    return flagged.groupBy("id").agg(F.expr(f"{numerator} div {denominator} AS grade"))


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair (``low``, ``high``) in which it is compared.

    The largest component forms one side and the remaining components form the other. Each side is
    ordered by grade and split into blocks, so a member can only match a side's leading blocks.
    """
    loads = members.groupBy("pivot", "component").agg(F.sum("load").alias("load"))
    largest_components = loads.groupBy("pivot").agg(
        F.max_by("component", "load").alias("major")
    )
    tagged = lookup_join(members, largest_components, ["pivot"], by=["id"])
    tagged = checkpoint(
        tagged.withColumn("side", F.expr("int(is_crowded AND component = major)"))
    )

    def sum_load_below(side: int, grade: int) -> Column:
        return F.expr(f"sum(if(side = {side} AND grade < {grade}, load, 0))")

    starts = (
        F.array(*(sum_load_below(side, g) for g in range(_N_GRADES + 2)))
        for side in (0, 1)
    )
    grade_offsets = tagged.groupBy("pivot").agg(F.array(*starts).alias("starts"))

    start = "starts[side][int(grade)]"
    stop = "starts[side][int(grade) + 1]"
    block_index = (
        f"({start} + pmod(xxhash64(id), {stop} - {start})) div {BLOCK_SHINGLES}"
    )
    n_other_blocks = (
        f"ceil(starts[other_side][{_N_GRADES + 1} - int(grade)] / {BLOCK_SHINGLES})"
    )
    return (
        lookup_join(tagged, grade_offsets, ["pivot"], by=["id"])
        .selectExpr("*", "explode(sequence(0, 1 - side)) AS other_side")
        .filter(f"{n_other_blocks} > 0")
        .selectExpr("*", f"2 * ({block_index}) + side AS block")
        .selectExpr(
            "*", f"explode(sequence(other_side, 2 * {n_other_blocks} - 1, 2)) AS other"
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )


def _links(
    visits: DataFrame, place: Sequence[str], texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (``src``, ``dst``) edges between components whose texts match within a block.

    ``visits`` assigns texts to blocks, and ``place`` lists the block key columns.
    """

    def find_block_edges(block: pa.Table) -> pa.Table:
        components = block["component"].to_numpy()
        sets = similarity.shingle_sets(block["text"].combine_chunks())
        roots = components[similarity.lowest_linked(sets)]
        is_edge = components != roots
        return pa.table({"src": components[is_edge], "dst": roots[is_edge]})

    block_texts = texts.join(
        broadcast_if_small(visits.select("id", "component", *place)), "id"
    )
    blocks = spread(block_texts.select("component", "text", *place), *place).groupBy(
        *place
    )
    return blocks.applyInArrow(find_block_edges, "src bigint, dst bigint")
