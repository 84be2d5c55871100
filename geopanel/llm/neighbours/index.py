"""An inverted file (IVF) vector index, partitioned into cells that each fit in one task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.cells import rows_per_cell
from geopanel.llm.neighbours.space import CoarseQuantiser, as_doubles
from geopanel.llm.sampling import bounded_sample
from geopanel.storage import checkpoint

FIT_ROWS = 20_000

_MIN_FIT_ROWS_PER_LIST = 8


@dataclass(frozen=True)
class IndexLayout:
    """The size, first cell and cell count of each inverted list."""

    sizes: np.ndarray
    first_cells: np.ndarray
    n_cells: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, cell_rows: int) -> Self:
        """Pack small lists into shared cells and split large lists across dedicated cells."""
        n_cells = np.maximum(1, -(-sizes // cell_rows))
        first_cells, cell, used_rows = [], 0, 0
        for size, cell_count in zip(sizes, n_cells):
            if used_rows and used_rows + size > cell_rows:
                cell, used_rows = cell + 1, 0
            first_cells.append(cell)
            cell = cell + cell_count - 1
            used_rows = used_rows + size
        return cls(sizes, np.array(first_cells), n_cells)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose ``rows`` have ``vec_id``, ``vector``, ``list`` and ``cell`` columns.

    Each vector is stored once, unrotated. Rotating it within its cell is cheaper than shuffling
    two copies.
    """

    rows: DataFrame
    space: CoarseQuantiser
    layout: IndexLayout


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero ``embedding``."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector_sql = "embedding" if is_float32 else "CAST(embedding AS array<double>)"
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"{vector_sql} AS vector"
    )
    # Spark orders NaN above all other values, so the infinity check rejects it too.
    max_abs_sql = "greatest(array_max(vector), -array_min(vector))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {max_abs_sql} > 0 AND {max_abs_sql} < double('inf')"
        " AND size(array_compact(vector)) = size(vector)"
    )


def build_index(
    embeddings: DataFrame,
    n_lists: int | None = None,
    fit_rows: int = FIT_ROWS,
    cell_rows: int | None = None,
) -> VectorIndex:
    """Index all valid ``vec_id`` and ``embedding`` rows, training on up to ``fit_rows`` of them.

    ``n_lists`` defaults to the square root of the row count, capped at what the training sample
    can support. Rows are dropped if their id is null, or if their vector is null, empty, zero or
    has a null or non-finite component. Shorter vectors are zero-padded. Rows are not deduplicated.
    Empty input produces an empty index, and other columns are ignored.
    """
    vectors = filter_valid_vectors(embeddings)
    n_rows, n_dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample = bounded_sample(vectors, "vec_id", fit_rows).toArrow().sort_by("vec_id")
    n_lists = n_lists or min(math.isqrt(n_rows), fit_rows // _MIN_FIT_ROWS_PER_LIST)
    quantiser = CoarseQuantiser.fit(as_doubles(sample["vector"], n_dimensions), n_lists)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions = quantiser.directions(
                as_doubles(batch["vector"], quantiser.n_dimensions)
            )
            yield batch.append_column(
                "list", pa.array(quantiser.nearest_list(directions))
            )

    assigned = checkpoint(
        vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, list bigint")
    )
    counts = dict(assigned.groupBy("list").count().collect())
    sizes = np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantiser.centroids))]
    )
    cell_rows = cell_rows or rows_per_cell(
        embeddings.sparkSession, n_rows, n_dimensions
    )
    layout = IndexLayout.of(sizes, cell_rows)

    first_cell_sql, n_cells_sql = (
        f"array({', '.join(f'{value}L' for value in values)})[int(list)]"
        for values in (layout.first_cells, layout.n_cells)
    )
    cell = F.expr(f"{first_cell_sql} + pmod(xxhash64(vec_id), {n_cells_sql})")
    return VectorIndex(assigned.withColumn("cell", cell), quantiser, layout)
