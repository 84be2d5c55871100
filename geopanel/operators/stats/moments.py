"""First and second moments of multiple columns, stored as a mergeable struct.

A moments column is a struct of the row count ``n``, the arrays ``mean``, ``low`` and ``high``, and
the population covariance matrix ``cov``. Correlations and least-squares fits are derived from it,
so they need only a single pass over the data, with map-side partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance: a smaller range is floating-point error from averaging equal values.
CONSTANT_SPREAD = 1e-13


def compute_moments(columns: Sequence[str], with_means: bool = True) -> Column:
    """Return an aggregate expression for the moments of ``columns``, which must not contain nulls.

    Spark's whole-stage codegen supports at most 100 aggregation buffer fields. Six columns stay
    under that limit without the means, which correlations do not need.
    """

    def agg_array(function: str) -> str:
        return f"array({', '.join(f'{function}(double({name}))' for name in columns)})"

    def covariance(a: str, b: str) -> str:
        # Use a canonical argument order so that Spark computes each pair only once.
        return f"var_pop({a})" if a == b else f"covar_pop({min(a, b)}, {max(a, b)})"

    matrix = ", ".join(
        f"array({', '.join(covariance(a, b) for b in columns)})" for a in columns
    )
    return F.expr(
        f"struct(count(*) AS n, {agg_array('avg') if with_means else 'array()'} AS mean, "
        f"{agg_array('min')} AS low, {agg_array('max')} AS high, array({matrix}) AS cov)"
    )


def merge_moments(partials_col: str) -> Column:
    """Merge an array of partial moments (Chan et al. 1979). Returns null for an empty array."""
    return F.expr(f"""
        aggregate(slice({partials_col}, 2, size({partials_col})), get({partials_col}, 0), (a, b) -> struct(
            a.n + b.n AS n,
            zip_with(a.mean, b.mean, (p, q) -> p + (q - p) * b.n / (a.n + b.n)) AS mean,
            zip_with(a.low, b.low, (p, q) -> least(p, q)) AS low,
            zip_with(a.high, b.high, (p, q) -> greatest(p, q)) AS high,
            transform(a.cov, (line, i) -> transform(line, (entry, j) -> (
                a.n * entry + b.n * b.cov[i][j]
                + (a.mean[i] - b.mean[i]) * (a.mean[j] - b.mean[j]) * a.n * b.n / (a.n + b.n)
            ) / (a.n + b.n))) AS cov))""")


def non_constant_flags(moments_col: str) -> Column:
    """Return a boolean array marking which columns summarised in ``moments_col`` vary."""
    return F.expr(
        f"zip_with({moments_col}.low, {moments_col}.high, "
        f"(low, high) -> high - low > {CONSTANT_SPREAD} * greatest(abs(low), abs(high)))"
    )


def pearson(moments_col: str, i: str | int, j: str | int) -> Column:
    """Correlate columns ``i`` and ``j``: 1 on the diagonal, else null if either is constant."""
    m = moments_col
    ratio = (
        f"try_divide({m}.cov[{i}][{j}], sqrt({m}.cov[{i}][{i}] * {m}.cov[{j}][{j}]))"
    )
    return F.expr(f"""
        CASE WHEN {i} = {j} THEN 1D
             WHEN {m}.low[{i}] < {m}.high[{i}] AND {m}.low[{j}] < {m}.high[{j}]
             THEN if(abs({ratio}) > 1, signum({ratio}), {ratio}) END""")
