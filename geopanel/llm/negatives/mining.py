"""Mine (anchor, positive, hard negative) triplets from labelled embeddings.

Spark performs the top-level R-tree split: all rows are sorted and partitioned into slabs that each
fit in one task, so a skewed label or vector, even one covering a third of all rows, simply spans
more slabs. Each task bulk-loads its slab into a tree and queries it with batches of anchors. The
first pass finds positives in the slabs containing the anchor's label. The second finds negatives
within score windows derived from those positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.cells import CellQueryFn, rows_per_cell, query_cells
from geopanel.llm.matrices import as_matrix
from geopanel.llm.negatives.rtree import NO_SCORE, RTree, SearchBatch
from geopanel.operators.ranking import latest_per_key, number_rows, top_k_per_key
from geopanel.operators.skew import lookup_join
from geopanel.storage import materialize_as_parquet, checkpoint

_MAX_SCORE = 1 << 62
_RESULT_SCHEMA = "anchor_id bigint, slot bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Mining:
    """Mining settings: result counts and the score window, as percentages of a positive's score.

    Each component ``x`` is quantised to ``floor(scale * x)``, so scores are exact integers.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError(
                "Mining must ask for at least one positive and one negative"
            )
        if not -100 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("The percentages must ascend, and lie from -100 to 100")


DEFAULT_MINING = Mining()


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: Mining = DEFAULT_MINING,
    slab_rows: int | None = None,
) -> DataFrame:
    """Return the top negatives for each positive of every row matching ``is_anchor``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and an integer ``label``. Rows are ranked by
    descending inner product with the anchor, with ties broken by the smaller id. Positives are the
    top other rows with the anchor's label. Each positive's negatives are the top rows with a
    different label within its score window, so a positive scoring below 0 usually has none. Returns
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores.

    Rows are dropped if their id, label or vector is null, or a component is null or non-finite.
    Shorter and empty vectors are zero-padded. Duplicate rows are separate candidates, but never
    match their own id. Anchors are deduplicated by id, keeping the greatest label and vector. Empty
    input returns no rows, and other columns are ignored. Scores over 62 bits raise ``ValueError``.
    """
    quantised = materialize_as_parquet(
        _quantise_embeddings(embeddings, is_anchor, config.scale)
    )
    n_rows, n_dimensions, max_score = quantised.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)", "coalesce(max(own_score), 0)"
    ).first()
    if max_score >= _MAX_SCORE:
        raise ValueError(
            f"At a scale of {config.scale}, the scores do not fit whole numbers"
        )
    slab_rows = slab_rows or rows_per_cell(quantised.sparkSession, n_rows, n_dimensions)

    ordered = number_rows(
        quantised.drop("own_score"), ["label", F.get("vector", 0), "vec_id"]
    )
    slabs = ordered.selectExpr("*", f"(pos - 1) div {slab_rows} AS cell")
    anchors = slabs.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    anchors = checkpoint(latest_per_key(anchors, ["anchor_id"], ["label", "vector"]))

    positives = checkpoint(
        _search_slabs(
            slabs,
            _route_anchors_by_label(anchors, slabs),
            n_dimensions,
            True,
            config.n_positives,
        ).selectExpr(
            "anchor_id",
            "pos - 1 AS slot",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    all_cells = F.explode(F.sequence(F.lit(0), F.lit(max(0, n_rows - 1) // slab_rows)))
    probes = anchors.join(_score_windows(positives, config), "anchor_id").withColumn(
        "cell", all_cells
    )
    negatives = _search_slabs(slabs, probes, n_dimensions, False, config.n_negatives)
    return negatives.join(positives, ["anchor_id", "slot"]).selectExpr(
        "anchor_id",
        "positive_id",
        "pos AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows and quantise the rest. The maximum ``own_score`` bounds every score."""
    typed = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.col("embedding").cast("array<double>"),
        is_anchor.alias("is_anchor"),
    )
    # Spark orders NaN above all other values, so the infinity check rejects it too.
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).selectExpr(
        "vec_id",
        "label",
        "is_anchor",
        f"transform(embedding, x -> floor({scale} * x)) AS vector",
        "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) AS own_score",
    )


def _route_anchors_by_label(anchors: DataFrame, slabs: DataFrame) -> DataFrame:
    """Replicate each anchor to every slab containing its label, with a full-range score window."""
    cell_ranges = slabs.groupBy("label").agg(
        F.min("cell").alias("first"), F.max("cell").alias("last")
    )
    return lookup_join(anchors, cell_ranges, ["label"], by=["anchor_id"]).selectExpr(
        *anchors.columns,
        f"array({-_MAX_SCORE}L) AS lows",
        f"array({_MAX_SCORE}L) AS highs",
        "explode(sequence(first, last)) AS cell",
    )


def _score_windows(positives: DataFrame, config: Mining) -> DataFrame:
    """Compute each anchor's score bounds, ``lows`` and ``highs``, with one window per positive."""
    scores = F.sort_array(
        F.collect_list(F.col("positive_score").cast("decimal(19)")), asc=False
    )
    return (
        positives.groupBy("anchor_id")
        .agg(scores.alias("scores"))
        .selectExpr(
            "anchor_id",
            f"transform(scores, score -> bigint(ceil(score * {config.low_percent} / 100))) AS lows",
            f"transform(scores, score -> bigint(floor(score * {config.high_percent} / 100))) AS highs",
        )
    )


def _search_slabs(
    slabs: DataFrame, probes: DataFrame, n_dimensions: int, same_label: bool, k: int
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score window (``slot``) across all probed slabs."""

    def make_query_fn(slab: pa.Table) -> CellQueryFn:
        ids = slab["vec_id"].to_numpy()
        labels = slab["label"].to_numpy()
        tree = RTree.pack(ids, labels, as_matrix(slab["vector"], n_dimensions))

        def query_tree(batch: pa.Table) -> pa.Table:
            queries = _as_search_batch(batch, n_dimensions)
            top_k = tree.search(queries, same_label, k)
            anchors, slots, _ = hit_indices = np.nonzero(top_k.scores != NO_SCORE)
            columns = [
                queries.ids[anchors],
                slots,
                top_k.ids[hit_indices],
                top_k.scores[hit_indices],
            ]
            return pa.table(columns, ["anchor_id", "slot", "vec_id", "score"])

        return query_tree

    candidates = slabs.select("cell", "vec_id", "label", "vector")
    results = query_cells(candidates, probes, make_query_fn, _RESULT_SCHEMA)
    return top_k_per_key(results, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], k)


def _as_search_batch(batch: pa.Table, n_dimensions: int) -> SearchBatch:
    n_windows = batch["lows"].combine_chunks().value_lengths().to_numpy()
    lows, highs = (
        as_matrix(batch[name], n_windows.max()) for name in ("lows", "highs")
    )
    # Pad anchors that have fewer windows with empty windows, which match no score.
    lows[np.arange(n_windows.max()) >= n_windows[:, None]] = _MAX_SCORE
    ids = batch["anchor_id"].to_numpy()
    labels = batch["label"].to_numpy()
    return SearchBatch(
        ids, labels, as_matrix(batch["vector"], n_dimensions), lows, highs
    )
