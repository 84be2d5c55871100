"""Validate required columns and cast columns to their declared types."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from geopanel.functions.dates import iso_date
from geopanel.functions.numbers import decimal_number, whole_number


class SchemaError(ValueError):
    """Raised when a table does not meet a step's schema requirements."""


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` with ``table_name`` and any missing columns, ignoring case."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )


def require_numbers(df: DataFrame, names: Sequence[str], table_name: str) -> None:
    """Like ``require_columns``, but also require the columns to have a numeric type."""
    require_columns(df, names, table_name)
    fields = df.select(*map(quoted, names)).schema
    if invalid := [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]:
        raise SchemaError(
            f"{table_name} has no numbers in the column(s): {', '.join(invalid)}"
        )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return whole_number(text).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return decimal_number(text)
    if isinstance(data_type, DateType):
        return iso_date(text)
    return text.try_cast(data_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, keeping any extra columns.

    Values that cannot be cast become null; no rows are dropped. A missing column is an error.
    """
    require_columns(df, schema.names, "The table")
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        source_type = source_types[field.name.lower()]
        if source_type == field.dataType:
            continue
        if isinstance(source_type, StringType):
            casts[field.name] = try_cast_text(F.col(field.name), field.dataType)
        else:
            casts[field.name] = F.col(field.name).try_cast(field.dataType)
    return df.withColumns(casts) if casts else df
