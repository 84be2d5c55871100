"""Date parsing and formatting for the feeds. Invalid dates return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def us_date(text: Column) -> Column:
    """Parse an M/d/yy date with optional zero padding, assuming a year from 2000 to 2099."""
    year_first = F.regexp_replace(text, "(.+)/(.+)/(.+)", "20$3-$1-$2")
    return F.when(text.rlike(_US_DATE_PATTERN), year_first.try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def us_date_label(day: Column) -> Column:
    """Format a date as MM/dd/yy, such as ``02/09/20``."""
    return F.date_format(day, "MM/dd/yy")
