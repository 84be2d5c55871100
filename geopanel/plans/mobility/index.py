"""The mobility index: the sum of the percent changes across the six mobility categories.

The total is null if any category is missing. National, regional and duplicate rows are weighted
equally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.numbers import row_sum
from geopanel.operators.ranking import top_k_per_key
from geopanel.plans.defaults import TOP_K
from geopanel.plans.panel.merge import country_code_matches
from geopanel.sources.schemas import MOBILITY_CATEGORIES, PERCENT_COLUMNS


def with_row_totals(
    report: DataFrame, categories: Sequence[str] = MOBILITY_CATEGORIES
) -> DataFrame:
    """Add a per-row ``total`` and rename the key columns to ``cc``, ``country`` and ``uid``."""
    total = row_sum(F.expr(f"double({PERCENT_COLUMNS[name]})") for name in categories)
    return report.withColumn("total", total).withColumnsRenamed(
        {"country_region_code": "cc", "country_region": "country", "place_id": "uid"}
    )


def daily_index(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute ``mobility`` as the mean ``total`` by ``keys`` and day. Null keys are retained."""
    return totals.groupBy(*keys, "report_date").agg(F.avg("total").alias("mobility"))


def least_mobile_areas(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` provinces and districts with the lowest mean total per country code."""
    area_cols = ["sub_region_1", "sub_region_2"]
    means = (
        totals.filter(
            "cc IS NOT NULL AND sub_region_1 IS NOT NULL AND total IS NOT NULL"
        )
        .groupBy("cc", *area_cols)
        .agg(F.count("*").alias("n_rows"), F.avg("total").alias("mobility"))
    )
    ranked = top_k_per_key(means, ["cc"], ["mobility", *area_cols], k)
    return ranked.select("cc", "pos", *area_cols, "n_rows", "mobility")


def summarise_coverage(panel: DataFrame, totals: DataFrame) -> DataFrame:
    """Count each country's covered, incomplete, missing and lost days of mobility data.

    A panel day is covered if the report has a non-null total for it, incomplete if it has only
    null totals, and missing if it has no rows. The features fill the last two with 0. A lost day
    is in the report but not in the panel. Both sides are aggregated to arrays of distinct dates
    before the join; array size is bounded by the date range.
    """
    report_dates = (
        totals.groupBy("cc", "report_date")
        .agg(F.count("total").alias("n_totals"))
        .groupBy(F.expr("cc AS code"))
        .agg(
            F.expr("collect_list(if(n_totals > 0, report_date, NULL)) AS complete"),
            F.expr("collect_list(if(n_totals = 0, report_date, NULL)) AS partial"),
        )
    )
    panel_dates = panel.groupBy("country", "cc").agg(
        F.collect_list("report_date").alias("days")
    )
    return (
        panel_dates.join(report_dates, country_code_matches("code"), "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("complete", "partial")}
        )
        .selectExpr(
            "country",
            "cc",
            "bigint(size(days)) AS panel_days",
            "bigint(size(array_intersect(days, complete))) AS covered_days",
            "bigint(size(array_intersect(days, partial))) AS incomplete_days",
            "bigint(size(array_except(days, complete || partial))) AS missing_days",
            "bigint(size(array_except(complete || partial, days))) AS lost_days",
        )
    )
