"""Lossless storage of results as folders of CSV files with headers."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geopanel import storage
from geopanel.operators.schema import SchemaError
from geopanel.session import run_concurrently

log = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark only distinguishes them on read
# if nullValue is something else, so use a Unicode noncharacter that should not occur in the data.
NULL_SENTINEL = "\uffff"
_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": NULL_SENTINEL,
}
# Names may contain line breaks, and multiLine files are not splittable, so cap the file size.
_ROWS_PER_FILE = 1_000_000


class IncompleteOutputError(RuntimeError):
    """Raised when a stored result is missing or only partially written."""


class CsvStore:
    """Stores named results under ``folder``, or under a unique path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = storage.resolve_output_folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the folder containing a result's part files."""
        return storage.child_path(self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the result was completely written."""
        return storage.is_complete(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Archive any existing result, write ``df`` and read it back."""
        storage.archive_existing_output(self.spark, self.path(name))
        writer = df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
        writer.csv(self.path(name), compression="none")
        storage.write_marker(self.spark, self.path(name))
        log.info("Stored %s", self.path(name))
        return self.read(name, df.schema)

    def write_all(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent results concurrently."""
        write_tasks = {
            name: partial(self.write, name, df) for name, df in results.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write results concurrently, for builders that trigger their own Spark jobs."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a completed result, failing if a header or value does not match ``schema``."""
        if not self.has(name):
            raise IncompleteOutputError(
                f"{self.path(name)} is missing or was only partly written"
            )
        part_file = storage.find_name(self.spark, self.path(name), "part-")
        header = part_file and storage.read_first_line(
            self.spark, storage.child_path(self.path(name), part_file)
        )
        if header != ",".join(schema.names):
            raise SchemaError(
                f"{self.path(name)} has the columns {header}, not {schema.names}"
            )
        reader = self.spark.read.schema(schema).options(**_DIALECT, **_READ_OPTIONS)
        return reader.csv(self.path(name))
