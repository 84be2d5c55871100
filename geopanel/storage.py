"""File system helpers and management of the folder shared by all executors.

Paths use the Hadoop FileSystem API, so any file system that Spark can write to is supported.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from geopanel.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETION_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"
# Name prefixes of part files, marker files and their checksum files.
_RESULT_FILE_PREFIXES = ("part-", "_", ".part-", "._")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may leave it unset, and then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="geopanel-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not f"{checkpoint_dir}/".startswith(f"{qualify_path(spark, folder)}/"):
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, prefixed with ``label``."""
    return child_path(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique results path in the shared folder."""
    return output or make_unique_path(spark, "results")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a temporary folder that is deleted on exit.

    Unlike ``checkpoint``, this gives downstream joins accurate size statistics.
    """
    path = make_unique_path(rows.sparkSession, "table")
    atexit.register(_remove_at_exit, *_resolve(rows.sparkSession, path))
    return write_table(rows, path)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the folder when the ``with`` block exits."""
    path = make_unique_path(rows.sparkSession, "scratch")
    try:
        yield write_table(rows, path)
    finally:
        file_system, location = _resolve(rows.sparkSession, path)
        file_system.delete(location, True)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Archive any existing output, write ``rows`` as Parquet and read them back."""
    archive_existing_output(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def make_attempt_path(folder: str) -> str:
    """Return a unique attempt path under ``folder``, so that retries never overwrite files."""
    return child_path(folder, f"attempt={uuid.uuid4().hex}")


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return a completed attempt path (see ``make_attempt_path``) under ``folder``, if any."""
    attempts = (child_path(folder, name) for name in list_names(spark, folder))
    return next((path for path in attempts if is_complete(spark, path)), None)


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into a sibling ``_superseded`` folder.

    Nothing is deleted, so a failed or accidental rerun loses no data. Raises ``FileExistsError``
    if ``path`` contains anything other than Spark part files and markers.
    """
    unexpected = [
        name
        for name in list_names(spark, path)
        if not name.startswith(_RESULT_FILE_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not replaced, since {unexpected[0]} is no stored result"
        )
    file_system, location = _resolve(spark, qualify_path(spark, path))
    if not file_system.exists(location):
        return
    name = f"{location.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    _, archive_path = _resolve(
        spark, child_path(location.getParent().toString(), SUPERSEDED_FOLDER, name)
    )
    if not (
        file_system.mkdirs(archive_path.getParent())
        and file_system.rename(location, archive_path)
    ):
        raise OSError(
            f"The earlier result in {path} could not be moved to {archive_path.toString()}"
        )


def child_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so that it resolves the same on every node."""
    file_system, location = _resolve(spark, path)
    return file_system.makeQualified(location).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, location = _resolve(spark, path)
    return file_system.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, location = _resolve(spark, path)
    return file_system.isFile(location)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder``, or nothing if it does not exist."""
    file_system, location = _resolve(spark, folder)
    if file_system.exists(location):
        yield from (
            entry.getPath().getName() for entry in file_system.listStatus(location)
        )


def find_name(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Return the name of an entry in ``folder`` that starts with ``prefix``, if any."""
    return next(
        (name for name in list_names(spark, folder) if name.startswith(prefix)), None
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of an ASCII file without starting a Spark job."""
    file_system, location = _resolve(spark, path)
    with closing(file_system.open(location)) as stream:
        return stream.readLine()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the completion marker."""
    return exists(spark, child_path(folder, COMPLETION_MARKER))


def write_marker(
    spark: SparkSession, folder: str, name: str = COMPLETION_MARKER
) -> None:
    """Create an empty marker file in ``folder``, since some clusters disable Spark's own."""
    file_system, location = _resolve(spark, child_path(folder, name))
    file_system.createNewFile(location)


def _remove_at_exit(file_system: JavaObject, location: JavaObject) -> None:
    # If the JVM has already shut down, leave cleanup to the shared folder's retention policy.
    with suppress(Py4JError, ConnectionError):
        file_system.delete(location, True)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
