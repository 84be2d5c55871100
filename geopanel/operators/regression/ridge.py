"""Ridge regression for any number of groups, penalties and folds in a single pass over the data.

With population moments and s the label's standard deviation, the coefficients b solve
(Cov(X) + (reg_param / s) * diag(Var(X))) b = Cov(X, label), and the intercept is not penalised.
This matches MLlib's ``LinearRegression``. Both the fits and the validation errors are computed from
moments, so a full grid search needs only one aggregation. Constant features get a coefficient of 0,
as do all features when the label is constant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.operators.regression.split import N_FOLDS
from geopanel.operators.stats.moments import (
    compute_moments,
    merge_moments,
    non_constant_flags,
)

_MODEL_COLUMNS = ("n_train", "intercept", "coefficients")
_NO_FOLD = -1


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    reg_params: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_train``, ``intercept`` and ``coefficients`` for each group and ``reg_param``."""
    moments_df = df.groupBy(*by).agg(
        compute_moments([*features, "label"]).alias("train")
    )
    models_df = _solve_normal_equations(
        moments_df.filter("train.n > 0"), len(features), reg_params
    )
    return models_df.select(*by, "reg_param", *_MODEL_COLUMNS)


def cross_validate_ridge(
    df: DataFrame,
    features: Sequence[str],
    reg_params: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit as in ``fit_ridge`` and add ``cv_rmse``, the mean RMSE over each held-out ``fold``.

    ``cv_rmse`` is null if a fold is empty.
    """
    splits_df = (
        _moments_by_part(df, features, "fold", by)
        .selectExpr("*", f"explode(sequence({_NO_FOLD}, {N_FOLDS - 1})) AS held_out")
        .selectExpr(
            *by,
            "held_out",
            "filter(parts, other -> other.part <> held_out).moments AS others",
            "get(filter(parts, other -> other.part = held_out), 0).moments AS test",
        )
    )
    models_df = _solve_normal_equations(
        splits_df.withColumn("train", merge_moments("others")),
        len(features),
        reg_params,
    )
    return (
        models_df.withColumn("rmse", _rmse_from_moments("test"))
        .groupBy(*by, "reg_param")
        .agg(
            F.expr(f"if(count(rmse) = {N_FOLDS}, avg(rmse), NULL) AS cv_rmse"),
            *(
                F.expr(f"first({name}) FILTER (WHERE held_out = {_NO_FOLD}) AS {name}")
                for name in _MODEL_COLUMNS
            ),
        )
    )


def fit_ridge_on_history(
    df: DataFrame, features: Sequence[str], reg_param: float, period_col: str
) -> DataFrame:
    """For each calendar period after the first, fit on all earlier periods (expanding window)."""
    history_df = (
        _moments_by_part(df, features, period_col, by=())
        .selectExpr("parts", f"posexplode(parts.part) AS (n_earlier, {period_col})")
        .filter("n_earlier > 0")
        .selectExpr(period_col, "slice(parts.moments, 1, n_earlier) AS earlier")
    )
    models_df = _solve_normal_equations(
        history_df.withColumn("train", merge_moments("earlier")),
        len(features),
        [reg_param],
    )
    return models_df.select(period_col, *_MODEL_COLUMNS)


def _moments_by_part(
    df: DataFrame, features: Sequence[str], part_col: str, by: Sequence[str]
) -> DataFrame:
    """Collect each group's moments by low-cardinality ``part_col`` into sorted array ``parts``."""
    return (
        df.groupBy(*by, F.col(part_col).alias("part"))
        .agg(compute_moments([*features, "label"]).alias("moments"))
        .groupBy(*by)
        .agg(F.expr("sort_array(collect_list(struct(part, moments))) AS parts"))
    )


def _solve_normal_equations(
    moments_df: DataFrame, n_features: int, reg_params: Sequence[float]
) -> DataFrame:
    """Fit one model per penalty from the moments in ``train``, whose last variable is the label.

    The system is positive definite, so Gauss-Jordan elimination needs no pivoting.
    """
    indices = f"sequence(0, {n_features - 1})"
    augmented_matrix = f"""
        transform({indices}, i -> transform(train.cov[i], (entry, j) -> CASE
            WHEN NOT (varies[i] AND varies[j] AND varies[{n_features}]) THEN if(i = j, 1D, 0D)
            WHEN i = j THEN entry * (1 + reg_param / sqrt(train.cov[{n_features}][{n_features}]))
            ELSE entry END))"""
    coefficients = f"""
        aggregate({indices}, {augmented_matrix},
            (m, p) -> transform(m, (line, i) -> transform(line, (entry, j) ->
                if(i = p, 0D, entry) + if(i = p, 1D, -line[p]) * try_divide(m[p][j], m[p][p]))),
            m -> transform(m, line -> line[{n_features}]))"""
    penalties = ", ".join(f"{float(reg_param)}D" for reg_param in reg_params)
    return (
        moments_df.withColumn("varies", non_constant_flags("train"))
        .selectExpr("*", f"explode(array({penalties})) AS reg_param")
        .selectExpr("*", "train.n AS n_train", f"{coefficients} AS coefficients")
        # Weights that map a row's features and label to its residual, ignoring the intercept.
        .selectExpr(
            "*", "concat(transform(coefficients, b -> -b), array(1D)) AS contrast"
        )
        .selectExpr("*", f"{_dot_product_sql('contrast', 'train.mean')} AS intercept")
    )


def _rmse_from_moments(moments_col: str) -> Column:
    """Compute the RMSE from moments, using MSE = residual variance + squared mean residual."""
    variance = _dot_product_sql(
        "contrast",
        f"transform({moments_col}.cov, line -> {_dot_product_sql('contrast', 'line')})",
    )
    bias = f"{_dot_product_sql('contrast', f'{moments_col}.mean')} - intercept"
    return F.expr(f"sqrt(greatest({variance}, 0D) + pow({bias}, 2))")


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (u, v) -> u * v), 0D, (sum, term) -> sum + term)"
