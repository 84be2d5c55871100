"""Read WARC archives in parallel byte-range splits, without an index.

Each task scans its split for the gzip magic bytes, validates a candidate by decoding it, and reads
the records that start within the split. This lets many executors share one large archive.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from geopanel.llm.warc.files import ARCHIVE_SUFFIX, resolve_filesystem
from geopanel.llm.warc.members import Archive

# The default split size targets two splits per core, clamped to these bounds.
MIN_SPLIT_BYTES = 256 << 10
MAX_SPLIT_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20
_MAX_TASKS_PER_CORE = 32
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` (a file, directory or glob), one row per record.

    The columns are ``archive``, ``offset``, ``headers`` (with lowercase names) and ``payload``
    (empty for revisit records). The result does not depend on ``split_bytes``. Empty directories
    and files produce no rows. An archive that is corrupt or not compressed per record fails the job
    with its name and the byte offset; nothing is silently skipped.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
    n_files, n_bytes = files.selectExpr("count(*)", "coalesce(sum(length), 0)").first()
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = split_bytes or min(
        max(n_bytes // n_cores // 2, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    splits = (
        files.where("length > 0")
        .selectExpr(
            "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
        )
        .selectExpr("*", f"start + {split_bytes}L AS stop")
    )
    n_tasks = min(n_files + n_bytes // split_bytes, _MAX_TASKS_PER_CORE * n_cores)
    return splits.repartition(max(1, n_tasks)).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            yield from _read_range(**byte_range)


def _read_range(path: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
    file_system, file_path = resolve_filesystem(path)
    rows, n_bytes = [], 0
    with file_system.open_input_file(file_path) as file:
        for record in Archive(path, file).records(start, stop):
            rows.append(
                (path, record.offset, list(record.headers.items()), record.payload)
            )
            n_bytes += len(record.block) + record.end - record.offset
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
