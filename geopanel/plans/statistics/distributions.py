"""Distribution statistics for new cases, incidence and mobility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.stats.density import bandwidth, kernel_density
from geopanel.operators.timeseries import with_changes
from geopanel.plans.cases.outcomes import infections_per_1000
from geopanel.plans.mobility.features import drop_correction_days
from geopanel.plans.places.reports import with_place_attributes
from geopanel.sources.schemas import PERCENT_COLUMNS

PERCENTILES = (25, 50, 75, 95)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Theta sketches are exact up to 4,096 distinct places, with a 1.6% standard error above that.
_SKETCH_BITS = 12


def new_cases(panel: DataFrame) -> DataFrame:
    """Return daily ``confirmed_change`` per country, with nulls as 0 and corrections dropped."""
    changes = with_changes(panel, "country", ["confirmed"])
    return drop_correction_days(changes.fillna(0, "confirmed_change"))


def summarize_new_cases(panel: DataFrame) -> DataFrame:
    """Return each country's sorted daily ``new_cases``, summary statistics and KDE bandwidth."""
    value_col = "confirmed_change"
    return (
        new_cases(panel)
        .groupBy("country")
        .agg(
            F.count(value_col).alias("n"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            F.stddev_pop(value_col).alias("std_dev"),
            bandwidth(F.stddev_pop(value_col), F.count(value_col)).alias("bandwidth"),
            F.sort_array(F.collect_list(value_col)).alias("sample_values"),
        )
    )


def estimate_new_case_densities(panel: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of ``new_cases`` for each country."""
    densities = kernel_density(new_cases(panel), "country", "confirmed_change")
    return densities.select("country", "grid_index", "x", "density")


def estimate_category_densities(report: DataFrame) -> DataFrame:
    """Compute a kernel density estimate for each mobility category over the whole report."""
    category_cols = [
        F.expr(f"{column} AS {name}") for name, column in PERCENT_COLUMNS.items()
    ]
    changes = report.unpivot([], category_cols, "category", "change")
    return kernel_density(changes, "category", "change")


def estimate_daily_incidence_quantiles(
    current_reports: DataFrame,
    lookup: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate daily quantiles of cases per 1,000 people across places."""
    valid_reports = with_place_attributes(current_reports, lookup).filter(
        "confirmed IS NOT NULL AND population > 0"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        infections_per_1000(), probabilities, _QUANTILE_ACCURACY
    )
    return (
        valid_reports.groupBy("report_date")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .selectExpr("*", "explode(quantiles) AS (percent_point, infections_per_1000)")
        .select("report_date", "percent_point", "n", "infections_per_1000")
    )


def estimate_monthly_place_counts(totals: DataFrame) -> DataFrame:
    """Estimate the distinct places with complete mobility rows per country code and month.

    A null ``cc`` marks the global count, computed from the union of the country sketches. Theta
    sketches keep the lowest hashes, so row order and duplicates do not affect the estimates.
    """
    country_sketches = (
        totals.dropna(subset=["cc", "uid", "report_date", "total"])
        .groupBy("cc", F.trunc("report_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("uid", _SKETCH_BITS).alias("sketch"),
        )
    )
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_BITS)
    return (
        country_sketches.withColumn("cc", F.expr("explode(array(cc, NULL))"))
        .groupBy("cc", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("places_estimate"),
        )
    )
