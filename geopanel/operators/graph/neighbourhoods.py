"""Two-hop neighbourhood aggregates for all vertices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.skew import salted_join, tiled_join
from geopanel.storage import checkpoint

# 4,096 registers per sketch give a standard error of 1.6 percent; small sets are nearly exact.
_SKETCH_BITS = 12
_TILE_ROWS = 5_000


def two_hop_totals(
    vertices: DataFrame,
    edges: DataFrame,
    sum_cols: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``vertices`` within two outgoing hops of each edge endpoint (``centre``).

    ``sum_cols`` must be non-null integer columns, and ``min_cols`` can have any orderable type. The
    centre is included, and each vertex is counted once regardless of how many paths reach it.

    To avoid enumerating paths or members, vertex sets are encoded as 64-bit masks over words of
    consecutive ids and merged with bitwise OR. A full mask uses its word's precomputed aggregates,
    and a partial mask is reduced within its row. Neighbours with closer ids need fewer masks.
    """
    aggregates = [F.sum(name).alias(name) for name in sum_cols]
    aggregates += [F.min(name).alias(name) for name in min_cols]
    members = vertices.selectExpr(
        "id", *(f"bigint({name}) AS {name}" for name in sum_cols), *min_cols
    )
    words = members.groupBy(F.expr("shiftright(id, 6) AS word")).agg(
        F.collect_list(F.struct(*members.columns)).alias("members"),
        F.struct(F.min("id").alias("id"), *aggregates).alias("whole"),
    )
    masked_members_expr = (
        "filter(members, member -> bit_get(mask, int(member.id & 63)) = 1)"
    )
    masks = checkpoint(_two_hop_masks(edges))
    return (
        salted_join(masks, words.hint("merge"), ["word"], by=["centre"])
        .selectExpr(
            "centre", f"if(mask = -1, array(whole), {masked_members_expr}) AS picked"
        )
        .selectExpr(
            "centre",
            *(
                f"aggregate(picked.{name}, 0L, (sum, n) -> sum + n) AS {name}"
                for name in sum_cols
            ),
            *(f"array_min(picked.{name}) AS {name}" for name in min_cols),
        )
        .groupBy("centre")
        .agg(*aggregates)
    )


def _two_hop_masks(edges: DataFrame) -> DataFrame:
    """Return the ``mask`` of vertices within two hops for each ``centre`` and ``word``.

    Second-hop masks are pre-aggregated over aligned blocks of 8 and 64 ids. A centre that reaches a
    whole block joins to that aggregate, and to individual vertices only in partly covered blocks.
    """
    one_hop = checkpoint(
        _with_self_loops(edges)
        .groupBy("src", F.expr("shiftright(dst, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(dst & 63))) AS mask"))
    )

    def build_block_key(vertex: str, size: str | int) -> str:
        return f"named_struct('first', {vertex} & -{size}, 'size', {size})"

    block_keys = ", ".join(build_block_key("src", size) for size in (1, 8, 64))
    second_hops = (
        one_hop.selectExpr(f"explode(array({block_keys})) AS via", "word", "mask")
        .groupBy("via", "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    block_size_expr = "if(mask = -1, 64, if((mask >>> (bit & -8)) & 255 = 255, 8, 1))"
    first_hops = (
        one_hop.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .selectExpr("*", f"{block_size_expr} AS size")
        .filter("bit_get(mask, bit) = 1 AND bit % size = 0")
        .selectExpr(
            "src AS centre", f"{build_block_key('(word * 64 + bit)', 'size')} AS via"
        )
    )
    paths = tiled_join(
        first_hops,
        second_hops,
        "via",
        ["centre"],
        ["word"],
        _TILE_ROWS,
        one_hop.count(),
    )
    return paths.groupBy("centre", "word").agg(F.bit_or("mask").alias("mask"))


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return the exact ``one_hop`` count and ``two_hop_estimate`` of reachable vertices per ``id``.

    Both include the vertex itself. Two-hop sets around a hub are too large to materialise, so each
    vertex sends a HyperLogLog sketch of its neighbours back along its incoming edges. This keeps
    the cost linear in the number of edges.
    """
    distinct_edges = checkpoint(_with_self_loops(edges).distinct())
    sketches = distinct_edges.groupBy(F.expr("src AS via")).agg(
        F.hll_sketch_agg("dst", _SKETCH_BITS).alias("sketch")
    )
    first_hops = distinct_edges.selectExpr("src AS id", "dst AS via")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        salted_join(first_hops, sketches.hint("merge"), ["via"], by=["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("one_hop"),
            F.greatest(estimate, F.count("*")).alias("two_hop_estimate"),
        )
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add self-loops so that every vertex is part of its own neighbourhood."""
    return edges.selectExpr("stack(3, src, dst, src, src, dst, dst) AS (src, dst)")
