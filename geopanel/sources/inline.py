"""Small DataFrames built from Python values, such as model search scores."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_inline_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the ``schema`` fields of ``rows``.

    Uses Arrow to avoid starting Python workers.
    """
    columns = {name: [row[name] for row in rows] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)
