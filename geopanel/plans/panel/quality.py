"""Data quality checks for issues the merge ignores: unmatched names, bad cells, discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.numbers import whole_number
from geopanel.operators.reshape import Feeds, cell_array, day_columns, union_all
from geopanel.operators.skew import is_small_scan, spread
from geopanel.plans.panel.merge import aggregate_countries


def find_unmatched_names(series: Feeds, lookup: DataFrame) -> DataFrame:
    """Find the country names in each feed that are missing from the lookup.

    ``near_match`` is the first lookup name that differs only by case or leading or trailing spaces.
    """
    lookup_names = aggregate_countries(lookup).select("country").distinct()
    feed_countries = union_all(
        [
            wide_df.select(
                F.lit(feed).alias("feed"), F.expr("country_region AS country")
            )
            for feed, wide_df in series.items()
        ]
    )
    unmatched = (
        feed_countries.filter("country IS NOT NULL")
        .groupBy("feed", "country")
        .agg(F.count("*").alias("n_rows"))
        .join(lookup_names, "country", "left_anti")
    )
    normalized_name = F.expr("upper(trim(country)) AS folded")
    near_matches = lookup_names.groupBy(normalized_name).agg(
        F.min("country").alias("near_match")
    )
    return (
        unmatched.select("*", normalized_name)
        .join(near_matches, "folded", "left")
        .select("feed", "country", "n_rows", "near_match")
    )


def audit_series(series: Feeds) -> DataFrame:
    """Count duplicate rows, null cells, unparseable cells and decreases by feed and country.

    A decrease is a total below the previous numeric value in its row. Each wide row is checked
    independently, and only its counts and a SHA-256 fingerprint are passed to the aggregation.
    """
    packed = union_all(
        [_pack_day_columns(wide_df, feed) for feed, wide_df in series.items()]
    )
    if all(map(is_small_scan, series.values())):
        packed = spread(packed, "labels")
    parsed_values = F.array_compact(F.transform("cells", whole_number))
    decrease_flags = (
        "zip_with(numbers, slice(numbers, 2, size(numbers)), (one, next) -> next < one)"
    )
    row_metrics = packed.withColumn("numbers", parsed_values).selectExpr(
        "feed",
        "country",
        "unhex(sha2(to_json(concat(labels, cells)), 256)) AS fingerprint",
        "size(cells) AS n_cells",
        "size(array_compact(cells)) AS n_filled",
        "size(numbers) AS n_numbers",
        f"size(filter({decrease_flags}, fell -> fell)) AS n_falls",
    )
    return row_metrics.groupBy("feed", "country").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(*) - count(DISTINCT fingerprint) AS repeated_rows"),
        F.expr("sum(n_cells - n_filled) AS null_cells"),
        F.expr("sum(n_filled - n_numbers) AS unreadable_cells"),
        F.expr("sum(n_falls) AS decreases"),
    )


def _pack_day_columns(wide_df: DataFrame, feed: str) -> DataFrame:
    day_cols = day_columns(wide_df)
    label_cols = [
        F.col(f"`{name}`").cast("string")
        for name in wide_df.columns
        if name not in day_cols
    ]
    return wide_df.select(
        F.lit(feed).alias("feed"),
        F.expr("country_region AS country"),
        F.array(*label_cols).alias("labels"),
        cell_array(wide_df).alias("cells"),
    )


def reconcile_with_agency(panel: DataFrame) -> DataFrame:
    """Summarize discrepancies between confirmed cases and the agency's count for each country.

    A gap is confirmed minus agency cases. Ties for the largest absolute gap go to the earliest day.
    """
    gaps = panel.selectExpr("country", "report_date", "confirmed - agency_cases AS gap")
    largest_gap_expr = "min(struct(-abs(gap), report_date, gap))"
    return (
        gaps.filter("gap IS NOT NULL")
        .groupBy("country")
        .agg(
            F.expr("count(*) AS days_compared"),
            F.expr("count_if(gap <> 0) AS days_differing"),
            F.expr(f"{largest_gap_expr}.gap AS widest_gap"),
            F.expr(f"{largest_gap_expr}.report_date AS widest_gap_date"),
            F.expr("max(report_date) AS last_date"),
            F.expr("max_by(gap, report_date) AS last_gap"),
        )
    )
