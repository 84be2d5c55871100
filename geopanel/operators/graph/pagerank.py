"""PageRank with tolerance-based convergence."""

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geopanel.operators.convergence import ConvergenceError
from geopanel.operators.graph.messaging import MessageGraph, open_channels
from geopanel.storage import checkpoint

# Default random-walk restart probability and per-vertex convergence tolerance.
RESET_PROBABILITY = 0.15
TOLERANCE = 0.0001

_STEPS_PER_CYCLE = 6
_DELTA_COLUMNS = [f"change_{step}" for step in range(_STEPS_PER_CYCLE)]


def pagerank(
    edges: DataFrame,
    reset_probability: float = RESET_PROBABILITY,
    tolerance: float = TOLERANCE,
    max_steps: int = 600,
) -> DataFrame:
    """Return the ``id`` and ``pagerank`` of every edge endpoint, normalised to a mean of 1.

    The ranks solve r(v) = reset + (1 - reset) * sum(r(u) / outdegree(u)) over the edges from u to
    v. Parallel edges and self-loops count, and dangling vertices do not redistribute their rank.
    Iteration stops when no rank changes by more than ``tolerance``, which bounds each rank's
    relative error by twice ``tolerance / reset_probability``.

    Each step requires a shuffle, so ranks are extrapolated from their recent deltas every few steps
    (reduced rank extrapolation, Eddy 1979). This saves about 40 percent of the steps.
    """
    damping = 1 - reset_probability
    with open_channels(edges) as graph:
        state = (
            graph.edges.groupBy(F.expr("src AS id"))
            .agg(F.expr("sum(amount) AS degree"))
            .selectExpr("*", "1D AS rank", "1D AS change")
        )
        # Every vertex starts at rank 1 and sends all of it in the first step, so its first delta
        # is the incoming contribution minus (1 - reset_probability).
        correction = -damping
        residual_bound = math.inf
        for _ in range(math.ceil(max_steps / _STEPS_PER_CYCLE)):
            for step in range(_STEPS_PER_CYCLE):
                state = _propagate_deltas(graph, state, step, damping, correction)
                correction = 0.0
            state = checkpoint(state)
            stats = _compute_convergence_stats(state)
            if stats.largest is None or stats.largest <= tolerance:
                scaled = (F.col("rank") + F.expr(" + ".join(_DELTA_COLUMNS))) / (
                    stats.mean_rank or 1
                )
                return state.select("id", scaled.alias("pagerank"))

            # Each power iteration step shrinks the L1 residual by at least the damping factor.
            # To guarantee convergence, extrapolate only while the residual falls at that rate.
            within_bound = stats.total <= residual_bound
            weights = (
                _compute_extrapolation_weights(stats.products)
                if within_bound
                else np.eye(_STEPS_PER_CYCLE)[-1]
            )
            state = _extrapolate_ranks(state, weights)
            residual_bound = (
                min(residual_bound, stats.total) * damping**_STEPS_PER_CYCLE
            )
    raise ConvergenceError(f"PageRank did not settle within {max_steps} steps")


def _propagate_deltas(
    graph: MessageGraph, state: DataFrame, step: int, damping: float, correction: float
) -> DataFrame:
    """Compute the next deltas by distributing each vertex's last delta over its outgoing edges."""
    delta_col = _DELTA_COLUMNS[step - 1] if step else "change"
    passthrough_cols = ["degree", "rank", *_DELTA_COLUMNS[:step]]
    incoming_expr = f"sum({delta_col} * amount / greatest(degree, 1))"
    return (
        graph.send(state)
        .groupBy(F.expr("dst AS id"))
        .agg(
            *(
                F.expr(f"max(if(src = dst, {name}, NULL)) AS {name}")
                for name in passthrough_cols
            ),
            F.expr(
                f"{damping!r}D * {incoming_expr} + {correction!r}D AS {_DELTA_COLUMNS[step]}"
            ),
        )
    )


def _compute_convergence_stats(state: DataFrame) -> Row:
    """Return the last delta's max and L1 norms, the mean rank, and the deltas' inner products."""
    inner_products = [
        f"sum({min(a, b)} * {max(a, b)})"
        for a in _DELTA_COLUMNS
        for b in _DELTA_COLUMNS
    ]
    return state.selectExpr(
        f"max(abs({_DELTA_COLUMNS[-1]})) AS largest",
        f"sum(abs({_DELTA_COLUMNS[-1]})) AS total",
        f"avg(rank + {' + '.join(_DELTA_COLUMNS)}) AS mean_rank",
        f"array({', '.join(inner_products)}) AS products",
    ).first()


def _compute_extrapolation_weights(inner_products: list[float]) -> np.ndarray:
    """Return weights that sum to 1 and minimise the norm of the cycle's weighted delta sum."""
    gram = np.reshape(inner_products, (_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    regularised_gram = gram / gram.trace() + 1e-13 * np.eye(_STEPS_PER_CYCLE)
    weights = np.linalg.solve(regularised_gram, np.ones(_STEPS_PER_CYCLE))
    return weights / weights.sum()


def _extrapolate_ranks(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted means of the ranks and deltas over the steps of the cycle."""

    def build_weighted_sum(factors: np.ndarray) -> str:
        return " + ".join(
            f"{x!r}D * {name}" for x, name in zip(factors.tolist(), _DELTA_COLUMNS)
        )

    suffix_sums = np.cumsum(weights[::-1])[::-1]
    return state.selectExpr(
        "id",
        "degree",
        f"rank + {build_weighted_sum(suffix_sums)} AS rank",
        f"{build_weighted_sum(weights)} AS change",
    )
