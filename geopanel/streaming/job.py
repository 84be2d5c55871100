"""Base class for streaming jobs with file sources, checkpointing and an idempotent sink."""

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from geopanel import storage
from geopanel.operators.schema import SchemaError
from geopanel.sources.keyed_table import KeyedTable
from geopanel.sources.tables import Inputs, RawTables, is_csv

# Cap the micro-batch size to limit the work lost if a job stops while processing a backlog.
FILES_PER_BATCH = 10_000
# PySpark initializes its callbacks on the first foreachBatch call, which is not thread-safe.
_START_LOCK = threading.Lock()

# Per-type sentinels that never occur in the data, used as defaults for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": "'\uffff'",
    "date": "DATE '9999-01-23'",
    "timestamp": "TIMESTAMP '9999-01-23 04:56:00Z'",
}
_MISSING_COLUMN_MESSAGE = " lacks the required column: "


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with the given schema.

    A file with a missing column fails the batch instead of being filled with nulls by Spark.
    """
    if is_csv(path):
        raise ValueError(f"Streams read Parquet, not {path}")
    if storage.is_file(spark, path):
        # The file source treats a plain path as a directory, so match the file with a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    sentinels = {
        column.name: _MISSING_COLUMN_SENTINELS[column.dataType.simpleString()]
        for column in schema
    }
    fields_with_defaults = [
        StructField(
            column.name,
            column.dataType,
            True,
            {"EXISTS_DEFAULT": sentinels[column.name]},
        )
        for column in schema
    ]
    error_clauses = " ".join(
        f"WHEN {name} = {value} THEN raise_error(concat(_metadata.file_path, '{_MISSING_COLUMN_MESSAGE}', '{name}'))"
        for name, value in sentinels.items()
    )
    # By default, Spark skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(StructType(fields_with_defaults)).option(
        "maxFileAge", "36500d"
    )
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    validated_df = stream_df.filter(f"CASE {error_clauses} ELSE true END")
    return validated_df.select(
        *(validated_df[name].alias(name, metadata={}) for name in schema.names)
    )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory under ``output``.

    The micro-batch ID is used as the table version, so writes are exactly-once even when Spark
    replays the last batch after a restart.
    """

    # Name of the job's directory under ``output``.
    NAME: ClassVar[str]
    # Raw tables to read as streams, mapped to their schemas.
    SOURCES: ClassVar[Mapping[str, StructType]]

    def __init__(self, spark: SparkSession, inputs: Inputs, output: str | None = None):
        self.spark = spark
        self.inputs = RawTables(spark, inputs)
        self.folder = storage.child_path(
            storage.resolve_output_folder(spark, output), self.NAME
        )

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one input stream per entry in ``SOURCES``."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch from ``plan`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(
        self, interval: str | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if unset."""
        streams = [
            read_file_stream(
                self.spark, self.inputs.path(name), schema, files_per_batch
            )
            for name, schema in self.SOURCES.items()
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", storage.child_path(self.folder, "checkpoint"))
            .trigger(**trigger)
        )
        with _START_LOCK:
            return writer.foreachBatch(self.apply).start()

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result.

        Raises ``SchemaError`` if a file lacks a required column. Fix the file in place and rerun.
        """
        try:
            self.start(files_per_batch=files_per_batch).awaitTermination()
        except StreamingQueryException as exc:
            if match := re.search(rf"\S+{_MISSING_COLUMN_MESSAGE}\w+", str(exc)):
                raise SchemaError(match[0]) from exc
            raise
        return self.result()

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        exists_when: str = "true",
    ) -> KeyedTable:
        """Return a ``KeyedTable`` stored in the job's directory."""
        path = storage.child_path(self.folder, name)
        return KeyedTable(self.spark, path, schema, keys, exists_when)
