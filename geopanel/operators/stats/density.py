"""Grouped Gaussian kernel density estimation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.operators.skew import spread
from geopanel.storage import materialize_as_parquet, checkpoint

# Silverman's rule of thumb: the bandwidth is 1.06 * standard deviation * n^-0.2.
BANDWIDTH_FACTOR = 1.06
BANDWIDTH_EXPONENT = -0.2
GRID_POINTS = 100

_NEGLIGIBLE_DENSITY = 1e-100
_VALUES_PER_TASK = 2_000


def bandwidth(std_dev: Column, n: Column) -> Column:
    """Return the kernel bandwidth for a population standard deviation and sample size ``n``."""
    return BANDWIDTH_FACTOR * std_dev * F.pow(n, BANDWIDTH_EXPONENT)


def kernel_density(
    df: DataFrame, group_col: str, value_col: str, grid_points: int = GRID_POINTS
) -> DataFrame:
    """Evaluate the exact kernel ``density`` of each group's non-null values on a uniform grid.

    Grid points ``x``, indexed by ``grid_index``, cover the group's range [min, max). The output
    also includes ``n`` and ``bandwidth``. Constant groups produce no rows. Values are counted
    first, so kernels are evaluated per distinct value rather than per row, and high-cardinality
    groups are split across tasks.
    """
    histogram = materialize_as_parquet(
        df.filter(F.isnotnull(value_col))
        .groupBy(group_col, F.expr(f"double({value_col}) AS value"))
        .agg(F.count("*").alias("weight"))
    )
    weighted = histogram.join(
        checkpoint(_build_grids(histogram, group_col, grid_points)), group_col
    )
    kernel = "exp(-pow((low + grid_index * span / points - value) / bandwidth, 2) / 2)"
    density = f"kernels / (n * bandwidth * {math.sqrt(2 * math.pi)}D)"
    return (
        spread(weighted, group_col, F.expr("pmod(xxhash64(value), n_tasks)"))
        .selectExpr("*", "explode(sequence(0, points - 1)) AS grid_index")
        .groupBy(group_col, "grid_index")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("max(bandwidth) AS bandwidth"),
            F.expr("max(low + grid_index * span / points) AS x"),
            F.expr(f"sum(weight * {kernel}) AS kernels"),
        )
        .withColumn(
            "density", F.expr(f"if({density} < {_NEGLIGIBLE_DENSITY}, 0, {density})")
        )
        .drop("kernels")
    )


def _build_grids(histogram: DataFrame, group_col: str, grid_points: int) -> DataFrame:
    """Compute the sample size, bandwidth and grid parameters of each non-constant group.

    The weighted variance is expressed with Spark's covariance aggregates, which are numerically
    stable, unlike the naive sum-of-squares formula.
    """
    mean = "sum(weight * value) / sum(weight)"
    mean_offset = "covar_pop(weight, value) / avg(weight)"
    variance = (
        f"covar_pop(weight * value, value) / avg(weight) - {mean} * {mean_offset}"
    )
    grids = histogram.groupBy(group_col).agg(
        F.expr("sum(weight) AS n"),
        bandwidth(F.sqrt(F.expr(variance)), F.sum("weight")).alias("bandwidth"),
        F.expr("min(value) AS low"),
        F.expr("max(value) - min(value) AS span"),
        F.expr(f"ceil(count(*) / {_VALUES_PER_TASK}) AS n_tasks"),
    )
    return grids.filter("span > 0").withColumn("points", F.lit(grid_points))
