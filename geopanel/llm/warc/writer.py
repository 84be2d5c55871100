"""Write pages as WARC archives, deduplicating payloads with revisit records."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel import storage
from geopanel.llm.batches import as_objects
from geopanel.llm.warc.files import ARCHIVE_SUFFIX, GZIP_WINDOW_BITS, resolve_filesystem
from geopanel.operators.skew import lookup_join

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> int:
    """Write one record per ``page_id``, ``url``, ``html`` row and return the record count.

    For identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` gets a
    response record and the rest get revisit records. The extension fields ``WARC-Page-ID``,
    ``WARC-Refers-To-Page-ID`` and ``WARC-Payload-Length`` map records back to the source table.

    ``folder`` must be new or empty. Each task writes one archive to a hidden temporary file and
    renames it on completion, so task retries never publish partial or duplicate archives.

    Null html becomes an empty payload, and html is never truncated. A null or empty url is written
    as ``about:blank``, and line breaks in a url are percent-encoded. Pages with a null id always
    get a response record. Duplicate rows produce duplicate records, and empty input produces no
    archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    if any(storage.list_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    ).selectExpr("*", "octet_length(payload) AS size", "sha2(payload, 256) AS digest")
    originals = (
        payloads.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    joined = lookup_join(payloads, originals, ["digest"], by=["page_id"], how="left")
    records = joined.withColumn(
        "refers_to", F.expr("if(page_id > original, original, NULL)")
    )
    records = records.select(_serialize_record(captured_at or datetime.now(UTC)))

    write = partial(
        _write_archive, storage.qualify_path(spark, folder), compression_level
    )
    n_written = (
        records.mapInArrow(write, "n_records bigint").agg(F.sum("n_records")).first()[0]
    )
    storage.write_marker(spark, folder)
    return n_written or 0


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize each row as a binary WARC record, omitting null header fields."""
    is_revisit = F.col("refers_to").isNotNull()
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.col("size").cast("string"), F.lit(_BLANK_LINE)
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    escaped_url = F.expr(r"replace(replace(nullif(url, ''), '\r', '%0D'), '\n', '%0A')")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", captured_at),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Payload-Length": F.col("size"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("refers_to", captured_at)),
        "WARC-Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK_LINE), http_header
    )
    return F.concat(header.cast("binary"), body, F.lit(_BLANK_LINE.encode())).alias(
        "record"
    )


def _record_id(page_id: str, captured_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name = F.concat_ws(
        "/", F.lit(captured_at.isoformat()), F.col(page_id).cast("string"), "digest"
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_archive(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(as_objects(batch["record"]) for batch in batches)
    first_record = next(records, None)
    if first_record is None:
        return
    task = TaskContext.get()
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.attempt-{task.taskAttemptId()}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, None, buffer_size=1 << 20
    ) as archive:
        for record in chain([first_record], records):
            archive.write(zlib.compress(record, level, GZIP_WINDOW_BITS))
            n_records += 1
    file_system.move(temp_path, f"{path}/part-{task.partitionId():05d}{ARCHIVE_SUFFIX}")
    yield pa.record_batch({"n_records": [n_records]})
