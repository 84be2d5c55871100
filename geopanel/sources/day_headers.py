"""Parsing of date column headers in wide-format feeds."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from geopanel.operators.reshape import day_column_name
from geopanel.operators.schema import SchemaError


@dataclass(frozen=True)
class DayHeaders:
    """Parses headers containing ``marker`` as dates, with ``date_format`` in ``strptime`` syntax.

    Zero padding is optional, and two-digit years map to 2000-2099.
    """

    marker: str
    date_format: str

    def days(self, headers: Iterable[str], table: str) -> dict[str, date]:
        """Map each header containing ``marker`` to its date.

        Raises a ``SchemaError`` listing all unparseable or duplicate date headers, or if no header
        contains the marker.
        """
        dates = {
            header: self._day_of(header) for header in headers if self.marker in header
        }
        if unparseable := [header for header, day in dates.items() if day is None]:
            raise SchemaError(
                f"{table} has headers with {self.marker!r} that are no date in the format "
                f"{self.date_format}: {', '.join(unparseable)}"
            )
        date_counts = Counter(dates.values())
        if duplicates := [
            header for header, day in dates.items() if date_counts[day] > 1
        ]:
            raise SchemaError(
                f"{table} has several headers for one day: {', '.join(duplicates)}"
            )
        if not dates:
            raise SchemaError(f"{table} has no header with {self.marker!r}")
        return dates

    def standardize(self, wide_df: DataFrame, table: str) -> DataFrame:
        """Rename date columns to the format that the reshape operators expect."""
        dates = self.days(wide_df.columns, table)
        renames = {header: day_column_name(day) for header, day in dates.items()}
        return wide_df.toDF(
            *(renames.get(header, header) for header in wide_df.columns)
        )

    def _day_of(self, header: str) -> date | None:
        try:
            day = datetime.strptime(header, self.date_format).date()
        except ValueError:
            return None
        return (
            day.replace(year=2000 + day.year % 100) if "%y" in self.date_format else day
        )
