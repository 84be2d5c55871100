"""Directed graph construction from tables, with vertex degrees and transition weights."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.schema import require_columns
from geopanel.operators.skew import salted_join


@dataclass(frozen=True)
class Graph:
    """A property graph of vertices with a unique ``id`` and edges from ``src`` to ``dst``.

    Isolated vertices, parallel edges and endpoints missing from the vertex table are allowed.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(
        cls, vertices: DataFrame, edges: DataFrame, id_column: str = "id"
    ) -> Self:
        """Build a graph, validating required columns and dropping edges with a null endpoint."""
        require_columns(vertices, [id_column], "The vertex table")
        return cls(
            vertices.withColumn("id", F.col(id_column)), drop_incomplete_edges(edges)
        )

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Self:
        """Build a graph whose vertices are the distinct edge endpoints."""
        edges = drop_incomplete_edges(edges)
        return cls(edges.selectExpr("explode(array(src, dst)) AS id").distinct(), edges)

    def degrees(self) -> DataFrame:
        """Return every vertex and endpoint with ``is_vertex``, ``out_degree`` and ``in_degree``."""
        degree_counts = (
            self.edges.selectExpr("stack(2, src, true, dst, false) AS (id, leaves)")
            .groupBy("id")
            .agg(
                F.expr("count_if(leaves) AS out_degree"),
                F.expr("count_if(NOT leaves) AS in_degree"),
            )
        )
        return (
            self.vertices.withColumn("is_vertex", F.lit(True))
            .join(degree_counts, "id", "full")
            .fillna({"is_vertex": False, "out_degree": 0, "in_degree": 0})
        )


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null ``src`` or ``dst``."""
    require_columns(edges, ["src", "dst"], "The edge table")
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def with_transition_weights(edges: DataFrame) -> DataFrame:
    """Add ``weight``, the probability that a random walk at ``src`` follows this edge."""
    weights = edges.groupBy("src").agg(F.expr("1 / count(*) AS weight"))
    return salted_join(edges, weights, ["src"], by=["dst"])
