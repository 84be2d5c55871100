"""Queries on the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.deliveries import ingest, validation
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.schemas import PLACE_LOOKUP
from geopanel.sources.tables import Inputs, RawTables
from geopanel.storage import child_path, resolve_output_folder, write_table


def csv_file_validation(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Validate each file against its header and quarantine malformed lines under ``output``."""
    files = RawTables(spark, inputs).deliveries()
    CsvStore(spark, output).write("malformed_lines", validation.malformed_lines(files))
    return validation.summarise_files(files)


def series_csv_ingest(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the country totals of every case file version to a table under ``output``."""
    totals = ingest.issue_totals(RawTables(spark, inputs).deliveries())
    return write_table(
        totals, child_path(resolve_output_folder(spark, output), "issue_totals")
    )


def mobility_csv_ingest(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse the latest mobility files and write the typed rows to a table under ``output``."""
    files = ingest.get_latest_files(RawTables(spark, inputs).deliveries(), "mobility")
    path = child_path(resolve_output_folder(spark, output), "mobility_rows")
    return write_table(ingest.mobility_rows(files), path)


def lookup_csv_conform(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse places from the latest lookup files and report missing columns under ``output``."""
    files = ingest.get_latest_files(RawTables(spark, inputs).deliveries(), "lookup")
    missing = validation.missing_columns(files, PLACE_LOOKUP.names)
    CsvStore(spark, output).write("missing_columns", missing)
    return ingest.parse_lookup_files(files)


def series_reissue_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the totals added, revised or removed by each new version of a case file."""
    return ingest.diff_file_versions(RawTables(spark, inputs).deliveries())
