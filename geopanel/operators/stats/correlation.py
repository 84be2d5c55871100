"""Pearson and Spearman correlation matrices in long format, and lagged correlation.

A matrix has one row per ordered pair ``col_a``, ``col_b``. Its ``coefficient`` is 1 on the
diagonal and null where a column is constant. Ties get their average rank. Input columns must not
contain nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.operators.ranking import running_total
from geopanel.operators.skew import HotKeys
from geopanel.operators.stats.moments import compute_moments, pearson
from geopanel.storage import materialize_as_parquet

# Input column suffix per method. Spearman is the Pearson correlation of the rank columns.
_METHOD_SUFFIXES = {"pearson": "", "spearman": "_rank"}
# Broadcast a column's rank lookup if it has at most this many distinct values.
BROADCAST_VALUES = 500_000


def entity_correlations(
    df: DataFrame, entity_col: str, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute Pearson and Spearman matrices per entity and ``measure``, a named column group.

    All groups must have the same number of columns. Each entity's rows are collected into one
    array, so there must be few of them, e.g. one per day. A value's rank is the mean of its first
    and last position in the sorted array, which is much cheaper than one table sort per column.
    """
    names = list(
        dict.fromkeys(name for columns in measures.values() for name in columns)
    )
    collected = df.groupBy(entity_col).agg(
        F.collect_list(F.struct(*names)).alias("sample")
    )
    sorted_arrays = collected.selectExpr(
        "*",
        *(f"sort_array(sample.{name}) AS {name}_rising" for name in names),
        *(f"sort_array(sample.{name}, false) AS {name}_falling" for name in names),
    )
    rank_sum = "(array_position({0}_rising, {0}) + size(sample) + 1 - array_position({0}_falling, {0}))"
    ranked = sorted_arrays.selectExpr("*", "inline(sample)").selectExpr(
        entity_col,
        *names,
        *(f"{rank_sum.format(name)} / 2 AS {name}_rank" for name in names),
    )
    return _compute_correlation_matrices(ranked, [entity_col], measures)


def pooled_correlations(
    df: DataFrame, columns: Sequence[str], row_keys: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman matrices over a whole table of any size, using exact ranks.

    Scans ``df`` twice. Only distinct values are sorted, and their ranks are joined back to the
    rows. Low-cardinality columns use a broadcast join. The rest use a join with hot keys salted by
    ``row_keys``, which should be nearly unique per row.
    """
    ranks = materialize_as_parquet(_rank_distinct_values(df, columns))
    cardinalities = dict(ranks.groupBy("column_index").count().collect())
    for index, name in enumerate(columns):
        value_counts = ranks.filter(f"column_index = {index}").withColumnRenamed(
            "value", name
        )
        lookup = value_counts.selectExpr(name, f"rank AS {name}_rank")
        if cardinalities.get(index, 0) <= BROADCAST_VALUES:
            df = df.join(F.broadcast(lookup), name)
        else:
            hot_keys = HotKeys.of_counts(value_counts, [name])
            salted = hot_keys.split(df, row_keys)
            df = salted.join(hot_keys.copy(lookup), [name, "salt"]).drop("salt")
    return _compute_correlation_matrices(df, [], {"all": columns}).drop("measure")


def _rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the average rank of every distinct value in each column.

    All columns share one running count. This offsets each column's ranks by a constant, which does
    not affect correlations.
    """
    values_sql = ", ".join(f"double({name})" for name in columns)
    sort_keys = ["column_index", "value"]
    melted = df.selectExpr(f"posexplode(array({values_sql})) AS (column_index, value)")
    cumulative = running_total(
        melted.groupBy(*sort_keys).count(), sort_keys, F.col("count"), "last_rank"
    )
    return cumulative.selectExpr(
        *sort_keys, "count", "last_rank - (count - 1) / 2 AS rank"
    )


def _compute_correlation_matrices(
    ranked: DataFrame, keys: Sequence[str], measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute all matrices in one aggregation by stacking their inputs into shared columns."""
    matrices = [
        (measure, method) for measure in measures for method in _METHOD_SUFFIXES
    ]
    slot_cols = [f"slot_{i}" for i in range(len(next(iter(measures.values()))))]
    stack_args = []
    for index, (measure, method) in enumerate(matrices):
        stack_args += [
            str(index),
            *(
                f"double({name}{_METHOD_SUFFIXES[method]})"
                for name in measures[measure]
            ),
        ]
    stack_sql = f"stack({len(matrices)}, {', '.join(stack_args)}) AS (matrix, {', '.join(slot_cols)})"
    summaries = (
        ranked.selectExpr(*keys, stack_sql)
        .groupBy(*keys, "matrix")
        .agg(compute_moments(slot_cols, with_means=False).alias("moments"))
    )
    labels = F.lit(
        [[measure, method, *measures[measure]] for measure, method in matrices]
    )
    names = f"slice(labels, 3, {len(slot_cols)})"
    return (
        summaries.withColumn("labels", F.get(labels, "matrix"))
        .selectExpr(
            "*",
            f"posexplode({names}) AS (i, col_a)",
            f"posexplode({names}) AS (j, col_b)",
        )
        .withColumn("coefficient", pearson("moments", "i", "j"))
        .selectExpr(
            *keys,
            "labels[0] AS measure",
            "labels[1] AS method",
            "col_a",
            "col_b",
            "moments.n",
            "coefficient",
        )
    )


def lagged_correlations(
    df: DataFrame, entity_col: str, predictor_col: str, target_col: str, max_lag: int
) -> DataFrame:
    """Correlate ``target_col`` with ``predictor_col`` lagged by 0 to ``max_lag`` calendar days.

    Expects one row per entity and ``report_date``. A row with a null target is used only as a
    predictor. Returns every ``lag_days`` for every entity, along with ``n_pairs``.
    """
    lag_window = Window.partitionBy(entity_col).orderBy("day").rangeBetween(-max_lag, 0)
    history = F.collect_list(F.struct("day", predictor_col)).over(lag_window)
    # Keep rows with a null target at lag -1 so that their entity is not dropped.
    lag_moments = (
        df.withColumn("day", F.unix_date("report_date"))
        .withColumn("past", F.when(F.isnotnull(target_col), history))
        .selectExpr(
            entity_col,
            "day",
            target_col,
            "inline_outer(past) AS (past_day, past_value)",
        )
        .groupBy(entity_col, F.expr("coalesce(day - past_day, -1) AS lag_days"))
        .agg(
            compute_moments(["past_value", target_col], with_means=False).alias(
                "moments"
            )
        )
    )
    by_lag = lag_moments.groupBy(entity_col).agg(
        F.expr("map_from_entries(collect_list(struct(lag_days, moments))) AS by_lag")
    )
    return (
        by_lag.selectExpr("*", f"explode(sequence(0, {max_lag})) AS lag_days")
        .selectExpr(entity_col, "lag_days", "by_lag[lag_days] AS moments")
        .withColumn("coefficient", pearson("moments", 0, 1))
        .selectExpr(
            entity_col, "lag_days", "coalesce(moments.n, 0) AS n_pairs", "coefficient"
        )
    )
