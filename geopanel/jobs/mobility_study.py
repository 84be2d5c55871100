"""Analysis of the relationship between mobility and cases, based on the stored panel."""

from functools import partial

from pyspark.sql import DataFrame

from geopanel.jobs.stages import FEATURES
from geopanel.plans.mobility import features as mobility
from geopanel.plans.models.samples import country_samples
from geopanel.plans.models.search import compare_tuned_models
from geopanel.plans.statistics.correlations import focus_matrices
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import RawTables
from geopanel.storage import checkpoint


def run_mobility_study(
    tables: RawTables, store: CsvStore, focus: str, seed: int
) -> DataFrame:
    """Write the features and all reports alongside the panel, and return summary metrics.

    All reports are computed from the stored features. The ``regression`` report contains the best
    hyperparameters for both models.
    """
    features = FEATURES.write(tables, store)
    focus_features = checkpoint(mobility.filter_by_country(features, focus))
    reports = store.build_all(
        {
            "mobility_ranking": partial(mobility.least_mobile_countries, features),
            "daily_series": partial(mobility.daily_series, focus_features, focus),
            "correlation": partial(focus_matrices, focus_features, focus),
            "regression": partial(
                compare_tuned_models, country_samples(focus_features, seed)
            ),
        }
    )
    return _summary_metrics(reports)


def _summary_metrics(reports: dict[str, DataFrame]) -> DataFrame:
    ranking = reports["mobility_ranking"].selectExpr(
        "'ranking'", "country", "mobility", "NULL"
    )
    correlation = reports["correlation"].selectExpr(
        "'correlation'",
        "concat_ws('/', measure, method, col_a, col_b)",
        "coefficient",
        "NULL",
    )
    regression = reports["regression"].selectExpr(
        "'regression'", "stack(2, 'mae', linear_mae, glm_mae, 'r2', linear_r2, glm_r2)"
    )
    metrics = ranking.union(correlation).union(regression)
    return metrics.toDF("section", "item", "figure", "glm_figure")
