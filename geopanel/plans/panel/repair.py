"""Repair cumulative series to preserve growth across gaps and remove negative daily changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.numbers import whole_number
from geopanel.functions.series import forward_fill, suffix_min
from geopanel.operators.reshape import Feeds, aggregate_days, feed_days, pack_days
from geopanel.operators.skew import is_small_scan, spread


def repair_totals(series: Feeds) -> DataFrame:
    """Return the ``total``, daily change and repaired cell counts by feed, country and day.

    Missing or invalid counts are forward-filled within their row, starting from 0. Each value is
    then capped at the minimum of all later values, so a correction overrides earlier counts. Wide
    rows are repaired within their partition, and only partial sums by country are shuffled, once.
    The input is repartitioned first only if every feed is a single small file.
    """
    packed = pack_days(series, ["country_region"]).filter("country_region IS NOT NULL")
    if all(
        is_small_scan(wide_df) and len(wide_df.inputFiles()) <= 1
        for wide_df in series.values()
    ):
        # Partitioning by cells alone would send every all-zero series to the same task.
        packed = spread(packed, "feed", "country_region", "cells")
    parsed_values = F.transform("cells", whole_number)
    repaired = (
        packed.withColumn(
            "counts", F.transform(parsed_values, lambda x: F.when(x >= 0, x))
        )
        .withColumn("filled", forward_fill(F.col("counts"), start=0))
        .withColumn("lowered", suffix_min(F.col("filled")))
    )
    agg_templates = {
        "total": "sum(get(lowered, {day}))",
        "total_change": "coalesce(sum(get(lowered, {day})) - sum(get(lowered, {day_before})), 0)",
        "filled_cells": "count(*) - count(get(counts, {day}))",
        "lowered_cells": "count(if(get(lowered, {day}) < get(filled, {day}), 1, NULL))",
    }
    totals = aggregate_days(
        repaired, ["feed", "country_region"], feed_days(series), agg_templates
    )
    return totals.withColumnRenamed("country_region", "country")
