"""Readers for the corpus tables, stored as ``<name>.parquet`` in a single directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators.schema import require_columns
from geopanel.operators.skew import is_small_scan, spread
from geopanel.storage import child_path


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fixed 25% holdout, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


@dataclass(frozen=True)
class Corpus:
    """Corpus table readers that raise ``SchemaError`` if a required column is missing."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the text documents to preprocess."""
        return self._for_costly_work("documents", "doc_id", "text")

    def pages(self) -> DataFrame:
        """Read the raw web pages."""
        return self._for_costly_work("pages", "page_id", "url", "html")

    def embeddings(self, *required_cols: str) -> DataFrame:
        """Read the embeddings, one vector per id."""
        return self._read("embeddings", "vec_id", "embedding", *required_cols)

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from the training data."""
        return self._read("benchmark", "item_id", "text")

    def training_labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` aliased to ``label``, excluding the holdout set."""
        labels = self._read("labels", "doc_id", label_col).filter(~is_held_out())
        return labels.select("doc_id", F.col(label_col).alias("label"))

    def path(self, table: str) -> str:
        """Return the Parquet path of ``table``."""
        return child_path(self.folder, f"{table}.parquet")

    def _read(self, table: str, *required_cols: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(table))
        require_columns(df, required_cols, table)
        return df

    def _for_costly_work(self, table: str, key: str, *required_cols: str) -> DataFrame:
        """Read a table, repartitioning it if it is one small file that would run as one task."""
        df = self._read(table, key, *required_cols)
        return (
            spread(df, key) if is_small_scan(df) and len(df.inputFiles()) == 1 else df
        )
