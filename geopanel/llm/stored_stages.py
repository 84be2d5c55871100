"""Materialize stages with an input manifest and reuse them while their inputs are unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import storage

MANIFEST = "_inputs"


def materialize_stage(
    spark: SparkSession,
    stage_dir: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
) -> str:
    """Materialize ``build()`` for the current ``inputs`` under ``stage_dir`` and return its path.

    Each attempt gets its own directory, with a JSON manifest in ``_inputs`` listing each input
    file's path, size and modification time. A marker named after a hash of this metadata is written
    last. An attempt with a matching marker is reused; otherwise a new one is created. Existing
    output is never overwritten.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(inputs))
    )
    manifest = files.drop("content")
    n_files, digest = manifest.select(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("*")))
    ).first()
    marker = f"_MADE_FROM-{n_files}-{digest}"
    for name in storage.list_names(spark, stage_dir):
        if storage.exists(spark, storage.child_path(stage_dir, name, marker)):
            return storage.child_path(stage_dir, name)

    path = storage.make_attempt_path(stage_dir)
    build().write.parquet(path)
    manifest.write.json(storage.child_path(path, MANIFEST))
    storage.write_marker(spark, path, marker)
    return path
