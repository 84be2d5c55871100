"""Correlations of mobility with cases and deaths, excluding days with negative corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.stats.correlation import (
    entity_correlations,
    lagged_correlations,
    pooled_correlations,
)
from geopanel.plans.defaults import DECIMALS
from geopanel.plans.mobility.features import (
    MOBILITY_FEATURES,
    filter_by_country,
    drop_correction_days,
)
from geopanel.sources.schemas import MOBILITY_CATEGORIES, PERCENT_COLUMNS
from geopanel.storage import checkpoint

MAX_LAG_DAYS = 30
COUNTERS = ("confirmed", "deaths")
# The columns in each measure's correlation matrix.
_MEASURES = {
    name: (f"{name}_month", f"{name}_week", f"{name}_change", *MOBILITY_FEATURES)
    for name in COUNTERS
}


def compute_country_correlations(features: DataFrame) -> DataFrame:
    """Compute per-country Pearson and Spearman matrices of mobility vs. cases and vs. deaths."""
    daily_df = _round_mobility_features(drop_correction_days(features))
    return entity_correlations(daily_df, "country", _MEASURES).drop("n")


def focus_matrices(features: DataFrame, focus: str) -> DataFrame:
    """Run ``compute_country_correlations`` for the focus country only."""
    return compute_country_correlations(filter_by_country(features, focus)).drop(
        "country"
    )


def compute_lagged_correlations(
    features: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each country's new cases with its mobility lagged by 0 to ``max_lag`` days."""
    daily_df = _round_mobility_features(features).selectExpr(
        "country",
        "report_date",
        "mobility",
        "if(confirmed_change >= 0, confirmed_change, NULL) AS new_cases",
    )
    return lagged_correlations(daily_df, "country", "mobility", "new_cases", max_lag)


def compute_pooled_correlations(place_features: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman matrices of mobility vs. cases over all places and days."""
    keys = ["uid", "report_date"]
    columns = _MEASURES["confirmed"]
    daily_df = _round_mobility_features(drop_correction_days(place_features)).select(
        *keys, *columns
    )
    return pooled_correlations(checkpoint(daily_df), columns, keys)


def compute_category_correlations(mobility_report: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman matrices of the six mobility categories over complete rows."""
    keys = ["place_id", "report_date"]
    category_exprs = [f"{column} AS {name}" for name, column in PERCENT_COLUMNS.items()]
    complete_rows = mobility_report.selectExpr(*keys, *category_exprs).dropna(
        subset=MOBILITY_CATEGORIES
    )
    return pooled_correlations(complete_rows, MOBILITY_CATEGORIES, keys)


def _round_mobility_features(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {name: F.round(name, DECIMALS) for name in MOBILITY_FEATURES}
    )
