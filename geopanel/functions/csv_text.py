"""Column expressions for parsing CSV content stored in a string column.

``from_csv`` requires a single schema for all rows and does not expose a line's field count. These
expressions allow each file to have its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content of a quoted field: non-quote characters or escaped (doubled) quotes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# A comma followed by a field. An unterminated quote consumes the rest of the line.
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
# Captures the content of a quoted field and any text after its closing quote.
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def content_lines(text: Column) -> Column:
    """Split file content on LF or CRLF, dropping lines that are empty or contain only spaces."""
    lines = F.split(
        F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    return F.filter(lines, lambda line: F.trim(line) != "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and empty fields."""
    quote_aware = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a field, preserving case and whitespace. Return null if it is empty."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
