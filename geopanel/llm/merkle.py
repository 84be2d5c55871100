"""Merkle manifest of a corpus, with a single root digest and compact per-row inclusion proofs.

Each group of rows has its own tree, and a top-level tree combines the groups' subroots. All digests
are SHA-256 in lower-case hex, and an internal node is the digest of its concatenated children.

Nodes are content-addressed, stored as records that map a digest to its children, so identical
subtrees are deduplicated. A proof request traverses down from the root: the digits of its rank
select a child at each node, the siblings are collected, and the path is reversed to form the proof.

Records are stored in pages that span a few levels and are keyed by their top digest, so traversal
takes one round of joins per page. Requests with a common path share one row, which avoids hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import storage
from geopanel.operators.ranking import number_rows
from geopanel.operators.reshape import union_all
from geopanel.operators.skew import lookup_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Page fan-out limit. A page spans as many levels as fit within it, but always at least one.
PAGE_WIDTH = 128

_EMPTY_RECORDS_SQL = (
    "CAST(array() AS array<struct<digest: string, children: array<string>>>)"
)
_EMPTY_PATH_SQL = "CAST(array() AS array<struct<place: int, siblings: array<string>>>)"
_TABLES = ("leaves", "groups", "pages")


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. ``root`` is None if the corpus is empty.

    ``leaves`` holds each row's ``tree``, zero-based ``rank`` in that tree, ``leaf`` digest and a
    ``row`` struct of retained columns. ``groups`` holds each ``tree`` with its ``name``,
    ``n_leaves`` and ``subroot``. ``pages`` holds the node ``records`` of each page, keyed by its
    top ``digest`` and number of ``levels``.
    """

    root: str | None
    arity: int
    leaves: DataFrame
    groups: DataFrame
    pages: DataFrame

    def records(self) -> DataFrame:
        """Return the ``digest`` and ``children`` of each distinct internal node."""
        return self.pages.select(F.inline("records")).distinct()

    def write(self, folder: str) -> None:
        """Write the manifest to a new ``folder``, from which proofs can be served later."""
        for name in _TABLES:
            getattr(self, name).write.parquet(storage.child_path(folder, name))
        columns = {"root": F.lit(self.root).cast("string"), "arity": F.lit(self.arity)}
        metadata = (
            self.leaves.sparkSession.range(1).withColumns(columns).select(*columns)
        )
        metadata.write.parquet(storage.child_path(folder, "root"))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load a stored manifest. The root is written last, so a partial write cannot be read."""
        paths = [storage.child_path(folder, name) for name in ("root", *_TABLES)]
        metadata, *tables = map(spark.read.parquet, paths)
        return cls(*metadata.first(), *tables)


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash the concatenated fields, each encoded as ``<bytes>:<text>``, or ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    keep: Sequence[str] = (),
    arity: int = 2,
) -> Manifest:
    """Build a manifest by hashing each row's ``fields``. Leaves retain ``doc_id`` and ``keep``.

    Leaves are sorted by ``doc_id`` within each group. Each chunk of ``arity`` consecutive nodes,
    including a shorter final chunk, is hashed into a parent until one node remains. A single leaf
    is its own subroot. The subroots, ordered by group, are combined into the root in the same way.

    Null is a valid group and sorts first, as do null ids. Null and empty fields hash differently,
    and texts are hashed in full. Rows with the same id are ordered by leaf digest, and duplicate
    rows each get a leaf. Empty input has no root. Other columns are ignored.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children")
    payload = F.struct("doc_id", *keep).alias("row")
    # Wrap the group in a struct to get a null-safe join key.
    key = F.struct(F.col(group_col).alias("name")).alias("named")
    hashed = storage.checkpoint(
        documents.select(key, leaf_digest(fields).alias("leaf"), payload)
    )
    ordered = number_rows(hashed, ["named.name", "row.doc_id", "leaf"])
    spans = ordered.groupBy("named").agg(
        F.min("pos").alias("first"), F.count("*").alias("n_nodes")
    )
    trees = number_rows(spans, ["first"]).selectExpr(
        "named", "first", "n_nodes", "pos - 1 AS tree"
    )
    leaves = lookup_join(ordered, trees, ["named"], by=["pos"])
    leaves = leaves.selectExpr("tree", "pos - first AS rank", "n_nodes", "leaf", "row")

    n_trees, max_leaves = trees.selectExpr(
        "count(*)", "coalesce(max(n_nodes), 0)"
    ).first()
    layout = _TreeLayout(arity)
    subroots, group_pages = layout.grow(
        leaves.withColumnRenamed("leaf", "digest"), max_leaves
    )
    top_leaves = subroots.selectExpr(
        "0L AS tree", "tree AS rank", f"{n_trees}L AS n_nodes", "digest"
    )
    roots, top_pages = layout.grow(top_leaves, n_trees)
    groups = trees.join(subroots, "tree")
    return Manifest(
        roots.agg(F.max("digest")).first()[0],
        arity,
        leaves.drop("n_nodes"),
        groups.selectExpr(
            "tree", "named.name", "n_nodes AS n_leaves", "digest AS subroot"
        ),
        storage.checkpoint(
            union_all(group_pages + top_pages).dropDuplicates(["digest", "levels"])
        ),
    )


def with_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add the ``subroot``, ``leaf`` and inclusion ``proof`` for each row's ``tree`` and ``rank``.

    Any rows of the manifest's ``leaves`` are valid requests. A proof runs from the leaf through the
    subroot to the root, listing each node's child index (``place``) and ``siblings``. Duplicate
    requests each get a result, and requests that match no leaf are dropped. Other columns are
    preserved.
    """
    layout = _TreeLayout(manifest.arity)
    # The subroots are the leaves of the top-level tree, so request one path per group.
    group_requests = manifest.groups.selectExpr(
        "0L AS tree", "tree AS rank", "n_leaves AS request"
    )
    group_requests = storage.checkpoint(group_requests)
    n_trees, max_leaves = group_requests.selectExpr(
        "count(*)", "coalesce(max(request), 0)"
    ).first()
    root = group_requests.filter("rank = 0").select(
        "tree",
        F.expr(f"{n_trees}L AS n_nodes"),
        F.expr(f"{_EMPTY_PATH_SQL} AS path"),
        F.lit(manifest.root).cast("string").alias("digest"),
    )
    subroots = layout.descend(manifest.pages, root, group_requests, n_trees)

    group_roots = subroots.selectExpr(
        "rank AS tree", "request AS n_nodes", "path", "digest"
    )
    leaf_requests = requests.select("tree", "rank", F.struct("*").alias("request"))
    leaves = layout.descend(manifest.pages, group_roots, leaf_requests, max_leaves)
    result = (
        F.col("request")
        .withField("subroot", F.col("top"))
        .withField("leaf", F.col("digest"))
    )
    return leaves.select(
        result.withField("proof", F.reverse("path")).alias("all")
    ).select("all.*")


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Only genuine rows match the manifest root."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.array_join(F.array_insert(step.siblings, step.place + 1, node), ""), 256
        )

    return F.aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class _TreeLayout:
    """Layout that splits trees of a given arity into tiers of pages, from the leaves up."""

    arity: int

    @property
    def _spans(self) -> list[int]:
        """Number of a page's bottom-level nodes covered by one child, for each page level."""
        powers = (self.arity**level for level in range(1, PAGE_WIDTH.bit_length()))
        return [1, *(span for span in powers if span * self.arity <= PAGE_WIDTH)]

    @property
    def _width(self) -> int:
        return self._spans[-1] * self.arity

    def grow(
        self, nodes: DataFrame, max_nodes: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Build each ``tree`` from its ``n_nodes`` ranked digests. Return the roots and pages."""
        pages = []
        for stride in self._strides(max_nodes):
            by_page = nodes.groupBy(
                "tree", "n_nodes", F.expr(f"rank div {self._width} AS rank")
            )
            nodes = storage.checkpoint(
                by_page.agg(
                    F.expr(
                        "sort_array(collect_list(struct(rank, digest))).digest AS layer"
                    )
                )
                .withColumn("levels", self._levels(stride))
                .withColumn("page", self._hashed_page())
                .selectExpr(
                    "tree",
                    "n_nodes",
                    "rank",
                    "levels",
                    "page.layer[0] AS digest",
                    "page.records",
                )
            )
            records = F.array_distinct("records").alias("records")
            pages.append(nodes.filter("levels > 0").select("digest", "levels", records))
        return nodes.select("tree", "digest"), pages

    def descend(
        self, pages: DataFrame, roots: DataFrame, requests: DataFrame, max_nodes: int
    ) -> DataFrame:
        """Traverse each request's ``tree`` from the root (``top``) to the ``digest`` at ``rank``.

        ``roots`` holds each tree's ``n_nodes``, root ``digest`` and the ``path`` to that root.
        """
        frontier = storage.checkpoint(
            roots.selectExpr("*", "digest AS top", "0L AS rank")
        )
        for stride in reversed(self._strides(max_nodes)):
            frontier_pages = (
                frontier.withColumn("levels", self._levels(stride))
                .join(pages.hint("merge"), ["digest", "levels"], "left")
                .withColumn("records", F.map_from_entries("records"))
                .withColumnRenamed("rank", "start")
            )
            prefixes = requests.selectExpr(
                "tree", f"rank - rank % {stride} AS rank"
            ).distinct()
            frontier = (
                (prefixes if stride > 1 else requests)
                .withColumn("start", F.expr(f"rank - rank % {stride * self._width}"))
                .join(frontier_pages.hint("merge"), ["tree", "start"])
                .filter("rank >= 0 AND rank < n_nodes")
                .withColumn("at", self._walked_page(stride))
                .withColumns(
                    {"digest": F.col("at.digest"), "path": F.concat("path", "at.path")}
                )
                .drop("start", "levels", "records", "at")
            )
        return frontier

    def _strides(self, max_nodes: int) -> list[int]:
        """Return the number of leaves under one bottom-level node of each tier."""
        strides = [1]
        while strides[-1] * self._width < max_nodes:
            strides.append(strides[-1] * self._width)
        return strides

    def _levels(self, stride: int) -> Column:
        """Count the levels of a tier at which the tree still has more than one node."""
        return F.expr(
            " + ".join(f"int(n_nodes > {stride * span})" for span in self._spans)
        )

    def _own_spans(self) -> str:
        return f"slice(array({', '.join(map(str, self._spans))}), 1, levels)"

    def _hashed_page(self) -> Column:
        """Hash a page up from its bottom ``layer``, returning the top layer and all ``records``."""
        chunk_starts = f"sequence(1, size(page.layer), {self.arity})"
        chunks = f"transform({chunk_starts}, first -> slice(page.layer, first, {self.arity}))"
        record = "struct(sha2(array_join(run, ''), 256) AS digest, run AS children)"
        # Transforming a single-element array binds the new records to a name so they can be reused.
        next_state = "struct(new.digest AS layer, concat(new, page.records) AS records)"
        step = f"transform(array(transform({chunks}, run -> {record})), new -> {next_state})[0]"
        initial = f"struct(layer, {_EMPTY_RECORDS_SQL} AS records)"
        return F.expr(
            f"aggregate({self._own_spans()}, {initial}, (page, span) -> {step})"
        )

    def _walked_page(self, stride: int) -> Column:
        """Traverse a page by the digits of ``rank``, returning the last ``digest`` and ``path``."""
        children = "records[at.digest]"
        digit = f"int(rank div {stride} div span % {self.arity})"
        siblings = f"filter({children}, (child, place) -> place <> {digit})"
        segment = f"struct({digit} AS place, {siblings} AS siblings)"
        step = f"struct({children}[{digit}] AS digest, concat(at.path, array({segment})) AS path)"
        initial = f"struct(digest, {_EMPTY_PATH_SQL} AS path)"
        return F.expr(
            f"aggregate(reverse({self._own_spans()}), {initial}, (at, span) -> {step})"
        )
