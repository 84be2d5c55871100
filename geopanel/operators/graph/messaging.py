"""Message passing over edges that are partitioned once and reused across iterations."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.skew import HotKeys
from geopanel.session import get_shuffle_partitions
from geopanel.storage import checkpoint

# Broadcast up to this many edges. Above it, edges stay partitioned and only vertices are shuffled.
BROADCAST_EDGES = 100_000
# Salt a vertex when its edge count exceeds both HUB_EDGES and HUB_PARTITIONS average partitions.
HUB_EDGES = 50_000
HUB_PARTITIONS = 1


@dataclass(frozen=True)
class MessageGraph:
    """Distinct ``src``, ``dst`` pairs weighted by ``amount``, with a self-loop on every vertex.

    The self-loop delivers a vertex's own state along with its messages. Each step is therefore one
    join and one aggregation that reads the state once, and the query plan grows linearly.

    With ``frontier_only``, self-loops have a separate join key, and only state rows with
    ``is_news`` set are also joined to the other edges.
    """

    edges: DataFrame
    n_edges: int
    frontier_only: bool = False
    hubs: HotKeys | None = None

    @property
    def vertices(self) -> DataFrame:
        """The ``id`` of every edge endpoint."""
        return self.edges.filter("src = dst").selectExpr("src AS id")

    @property
    def keys(self) -> list[str]:
        """The join keys between the vertex state and the edges."""
        return [
            "src",
            *["is_loop"] * self.frontier_only,
            *["salt"] * (self.hubs is not None),
        ]

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to its outgoing edges, renaming ``id`` to ``src``."""
        state = state.withColumnRenamed("id", "src")
        if self.frontier_only:
            is_loop_expr = (
                "explode(if(is_news, array(true, false), array(true))) AS is_loop"
            )
            state = state.selectExpr("*", is_loop_expr)
        if self.n_edges <= BROADCAST_EDGES:
            return state.join(F.broadcast(self.edges), self.keys)
        senders = self.hubs.copy(state) if self.hubs else state
        return self.edges.hint("merge").join(senders, self.keys)


@contextmanager
def open_channels(
    edges: DataFrame, amount: str = "1", merge: str = "sum", frontier_only: bool = False
) -> Iterator[MessageGraph]:
    """Prepare ``edges`` for message passing for the duration of the context.

    ``amount`` is a SQL expression for the integer edge weight, and ``merge`` is the aggregate that
    combines the weights of parallel edges. Added self-loops have weight 0. Hub edges are salted
    across tasks. The cache is backed by a checkpoint, from which partitions are recomputed if an
    executor is lost.
    """
    with_loops = edges.selectExpr(
        f"stack(3, src, dst, bigint({amount}), src, src, 0L, dst, dst, 0L) AS (src, dst, amount)"
    )
    merged = checkpoint(
        with_loops.groupBy("src", "dst").agg(F.expr(f"{merge}(amount) AS amount"))
    )
    if frontier_only:
        merged = merged.selectExpr("*", "src <=> dst AS is_loop")
    graph = MessageGraph(merged, merged.count(), frontier_only)
    if graph.n_edges <= BROADCAST_EDGES:
        yield graph
        return

    n_partitions = get_shuffle_partitions(edges.sparkSession)
    edges_per_salt = max(HUB_EDGES, HUB_PARTITIONS * graph.n_edges // n_partitions)
    hubs = HotKeys.of(merged, ["src"], edges_per_salt).pinned()
    if not hubs.table.isEmpty():
        graph = replace(graph, edges=hubs.split(merged, ["dst"]), hubs=hubs)
    # Shuffle and sort the edges once so that each step's join shuffles only the state.
    keys = graph.keys
    cached_edges = (
        graph.edges.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # Materialise the cache first, otherwise later plans will not reuse its partitioning.
        yield replace(graph, edges=cached_edges, n_edges=cached_edges.count())
    finally:
        cached_edges.unpersist()
