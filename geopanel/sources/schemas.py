"""Schemas of the raw tables and persisted pipeline stages."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

CASE_FEEDS = ("confirmed", "deaths", "recovered")
SERIES_FEEDS = (*CASE_FEEDS, "agency")

# Place categories whose visits the mobility report tracks, and their column names.
MOBILITY_CATEGORIES = (
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
)
PERCENT_COLUMNS = {
    name: f"{name}_percent_change_from_baseline" for name in MOBILITY_CATEGORIES
}


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def counter_feature_types(counters: Iterable[str]) -> dict[str, DataType]:
    """Return column types for each cumulative count, its daily change and its two rolling sums."""
    suffixes = ("", "_change", "_week", "_month")
    return {counter + suffix: LONG for counter in counters for suffix in suffixes}


PLACE_LOOKUP = record(
    uid=LONG,
    iso2=TEXT,
    iso3=TEXT,
    code3=LONG,
    fips=LONG,
    admin2=TEXT,
    province_state=TEXT,
    country_region=TEXT,
    lat=DOUBLE,
    long_=DOUBLE,
    combined_key=TEXT,
    population=LONG,
)

MOBILITY_REPORT = record(
    country_region_code=TEXT,
    country_region=TEXT,
    sub_region_1=TEXT,
    sub_region_2=TEXT,
    place_id=LONG,
    report_date=DATE,
    **dict.fromkeys(PERCENT_COLUMNS.values(), INT),
)

# Subsets of the report schema required by country-level and place-level analyses.
_OBSERVATION_COLUMNS = ("report_date", *PERCENT_COLUMNS.values())
COUNTRY_MOBILITY = select_fields(
    MOBILITY_REPORT, "country_region_code", "country_region", *_OBSERVATION_COLUMNS
)
PLACE_MOBILITY = select_fields(MOBILITY_REPORT, "place_id", *_OBSERVATION_COLUMNS)

DAILY_REPORTS = record(
    report_id=LONG,
    uid=LONG,
    report_date=DATE,
    updated_at=TIMESTAMP,
    confirmed=LONG,
    deaths=LONG,
    recovered=LONG,
)

PLACE_LINKS = record(src=LONG, dst=LONG, relationship=TEXT)

FEED_FILES = record(
    file_id=LONG, file_name=TEXT, feed=TEXT, received_at=TIMESTAMP, csv_text=TEXT
)

PANEL = record(
    cc=TEXT,
    report_date=DATE,
    country=TEXT,
    confirmed=LONG,
    deaths=LONG,
    recovered=LONG,
    population=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    agency_cases=LONG,
)

EDGES = record(country1=TEXT, country2=TEXT, distance_km=INT)

PANEL_COUNTERS = (*CASE_FEEDS, "agency_cases")

FEATURES = record(
    cc=TEXT,
    country=TEXT,
    report_date=DATE,
    mobility=DOUBLE,
    mobility_week=DOUBLE,
    mobility_month=DOUBLE,
    **counter_feature_types(PANEL_COUNTERS),
)
