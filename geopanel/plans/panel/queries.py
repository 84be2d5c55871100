"""Queries on the wide case feeds and the lookup table."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.operators.reshape import melt_matching
from geopanel.plans.defaults import TOP_K
from geopanel.plans.panel import merge, quality, repair
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import Inputs, RawTables


def country_dimension(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the country dimension with code, population and coordinates.

    Also writes the most populous countries under ``output``.
    """
    dimension = merge.aggregate_countries(RawTables(spark, inputs).lookup())
    CsvStore(spark, output).write("most_populous", merge.most_populous(dimension))
    return dimension


def most_populous_countries(
    spark: SparkSession, inputs: Inputs, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` most populous countries, a quick check that the lookup loaded correctly."""
    return merge.most_populous(
        merge.aggregate_countries(RawTables(spark, inputs).lookup()), k
    )


def series_melt(
    spark: SparkSession, inputs: Inputs, feed: str = "confirmed"
) -> DataFrame:
    """Melt one case feed into typed long-format rows, keeping every cell."""
    return merge.typed_cells(RawTables(spark, inputs).series([feed])[feed], feed)


def wide_table_melt(
    spark: SparkSession,
    inputs: Inputs,
    source: str = "mobility_report",
    marker: str = "percent_change",
    variable: str = "category",
    value: str = "total",
) -> DataFrame:
    """Melt any wide table, summing columns that match ``marker`` and using the rest as IDs."""
    return melt_matching(
        RawTables(spark, inputs).as_stored(source), marker, variable, value
    )


def case_series_repair(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build gap-filled, non-decreasing country series and write them as CSV under ``output``."""
    totals = repair.repair_totals(RawTables(spark, inputs).case_series())
    return CsvStore(spark, output).write("repaired_series", totals)


def province_panel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per province and day, with a column for each of the three case feeds."""
    return merge.build_province_counts(RawTables(spark, inputs).case_series())


def unmatched_country_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List country names missing from the lookup, with a suggested match."""
    tables = RawTables(spark, inputs)
    return quality.find_unmatched_names(tables.series(), tables.lookup())


def series_quality_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count null cells, unparseable cells, duplicate rows and decreases by feed and country."""
    return quality.audit_series(RawTables(spark, inputs).series())


def agency_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile each country's confirmed cases with the health agency's count."""
    tables = RawTables(spark, inputs)
    cells = merge.series_cells(tables.series(["confirmed", "agency"]))
    return quality.reconcile_with_agency(
        merge.build_panel(cells, tables.lookup(), ["confirmed"])
    )
