"""Reshape wide tables, such as time series with one string column per day, to long format."""

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType

from geopanel.functions.numbers import decimal_number, whole_number
from geopanel.operators.grouping import aggregate_high_cardinality
from geopanel.operators.schema import SchemaError, quoted
from geopanel.operators.skew import is_small_scan, spread

_DAY_COLUMN = re.compile(
    r"d_([0-9]{1,2})_([0-9]{1,2})_([0-9]{2}|[0-9]{4})", re.IGNORECASE
)
# Days aggregated per group. Spark's whole-stage codegen is limited to 100 columns.
_SPAN = 14

# Wide DataFrames keyed by feed name.
Feeds = Mapping[str, DataFrame]


def day_columns(wide: DataFrame) -> dict[str, date]:
    """Map each valid ``d_M_D_YYYY`` or ``d_M_D_YY`` (20YY) column to its date, in date order."""
    days = {name: day for name in wide.columns if (day := _day_of(name))}
    return dict(sorted(days.items(), key=lambda item: item[1]))


def day_column_name(day: date) -> str:
    """Format a date as a column name that ``day_columns`` recognises."""
    return f"d_{day.month}_{day.day}_{day.year:04d}"


def _day_of(column: str) -> date | None:
    match = _DAY_COLUMN.fullmatch(column)
    if match is None:
        return None
    month, day, year = map(int, match.groups())
    try:
        return date(year if len(match[3]) == 4 else 2000 + year, month, day)
    except ValueError:
        return None


def select_day_range(
    wide: DataFrame, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Drop day columns outside ``start`` to ``end`` (inclusive), pruning them from the scan."""
    return wide.drop(
        *(name for name, day in day_columns(wide).items() if not start <= day <= end)
    )


def cell_array(wide: DataFrame, template: str = "{}") -> Column:
    """Build a string array of the day columns in date order, applying a SQL template to each."""
    cells_sql = ", ".join(template.format(name) for name in day_columns(wide))
    return F.expr(f"CAST(array({cells_sql}) AS ARRAY<STRING>)")


def melt_days(feeds: Feeds, ids: Sequence[str], salts: int = 4) -> DataFrame:
    """Melt each day cell into a row of ``ids``, ``feed``, ``report_date`` and ``cell``.

    Null cells are kept, and the feeds may cover different days. Exploding an array keeps the plan
    small for any number of days, whereas ``unpivot`` would add a projection per day. Feeds too
    small to scan in parallel are repartitioned first, with at most ``salts`` tasks per ``ids`` key.
    """
    packed_df = pack_days(feeds, ids)
    if all(map(is_small_scan, feeds.values())):
        salt = (
            [F.expr(f"pmod(hash(try_element_at(cells, -1)), {salts})")]
            if salts > 1
            else []
        )
        packed_df = spread(packed_df, *ids, *salt)
    return _unpack_days(packed_df, ids)


def melt_blanked_days(feeds: Feeds, ids: Sequence[str]) -> DataFrame:
    """Like ``melt_days``, but replace non-null cells with empty strings to track presence only.

    The resulting rows are deduplicated before melting, which avoids most of the work.
    """
    return _unpack_days(
        pack_days(feeds, ids, "if({} IS NULL, NULL, '')").distinct(), ids
    )


def melt_last_days(feeds: Feeds, ids: Sequence[str]) -> DataFrame:
    """Like ``melt_days``, but only for each wide row's last day with a non-null cell."""
    search_sql = "array_max(transform(cells, (cell, i) -> if(cell IS NULL, NULL, i)))"
    last_index = (
        f"if(try_element_at(cells, -1) IS NULL, {search_sql}, size(cells) - 1) AS last"
    )
    # Two column names can parse to the same date.
    day_indices = (
        "explode(sequence(int(array_position(days, days[last])) - 1, last)) AS i"
    )
    indexed_df = (
        pack_days(feeds, ids).selectExpr("*", last_index).selectExpr("*", day_indices)
    )
    return indexed_df.selectExpr(
        *ids, "feed", "days[i] AS report_date", "cells[i] AS cell"
    )


def pack_days(feeds: Feeds, ids: Sequence[str], template: str = "{}") -> DataFrame:
    """Pack each wide row into ``ids``, ``feed``, and parallel ``days`` and ``cells`` arrays."""

    def pack_feed(feed: str, wide: DataFrame) -> DataFrame:
        return wide.select(
            *ids,
            F.lit(feed).alias("feed"),
            _day_array(wide).alias("days"),
            cell_array(wide, template).alias("cells"),
        )

    return union_all([pack_feed(feed, wide) for feed, wide in feeds.items()])


def _day_array(wide: DataFrame) -> Column:
    days = ",".join(map(str, day_columns(wide).values()))
    return F.expr(f"try_cast(split('{days}', ',') AS ARRAY<DATE>)")


def _day_positions(wide: DataFrame, calendar: Sequence[date]) -> Column:
    """Build arrays mapping each ``calendar`` day to its index in a row's cells, or null if absent.

    One array covers all cells, unless several column names parse to the same date.
    """
    positions = {day: [] for day in calendar}
    for position, day in enumerate(day_columns(wide).values()):
        positions[day].append(str(position))
    index_lists = zip_longest(*positions.values(), fillvalue="NULL")
    arrays_sql = ", ".join(f"array({', '.join(indices)})" for indices in index_lists)
    return F.expr(f"CAST(array({arrays_sql}) AS ARRAY<ARRAY<INT>>)")


def feed_days(
    feeds: Feeds, days_fn: Callable[[DataFrame], Column] = _day_array
) -> Column:
    """Rebuild the ``days`` array of ``pack_days`` from a row's ``feed``, to avoid shuffling it.

    Pass ``days_fn`` to represent a feed's days as something other than dates.
    """
    cases = [
        F.when(F.col("feed") == feed, days_fn(wide)) for feed, wide in feeds.items()
    ]
    return F.coalesce(*cases)


def _unpack_days(packed_df: DataFrame, ids: Sequence[str]) -> DataFrame:
    cells_df = packed_df.selectExpr(
        *ids, "feed", "days", "posexplode(cells) AS (i, cell)"
    )
    return cells_df.selectExpr(*ids, "feed", "days[i] AS report_date", "cell")


def sum_cells(
    cells_df: DataFrame, feeds: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Sum melted cells by ``keys`` and ``report_date``, with one output column per feed.

    A row is returned wherever any feed has a non-null cell, as in a null-safe full outer join.
    A sum is null if none of its cells is numeric. All feeds share one aggregation, so the cells
    are partially aggregated before the shuffle.
    """
    sums = [
        F.sum(F.when(F.col("feed") == feed, F.col("amount"))).alias(feed)
        for feed in feeds
    ]
    non_null_df = cells_df.filter("cell IS NOT NULL")
    if not sums:
        return non_null_df.select(*keys, "report_date").distinct()
    amounts_df = non_null_df.withColumn("amount", whole_number(F.col("cell")))
    return amounts_df.groupBy(*keys, "report_date").agg(*sums)


def aggregate_days(
    df: DataFrame, keys: Sequence[str], days: Column, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row of ``keys``, ``report_date`` and ``aggregates`` per group and day.

    ``df`` holds arrays aligned with ``days``, which may depend only on the keys. ``aggregates``
    maps output names to SQL, with ``{day}`` and ``{day_before}`` as placeholders for array indices.
    Days are aggregated in spans and melted last, so keys are stored and shuffled once per span.
    """

    def build_day_sql(offset: int) -> str:
        indices = {"day": f"start + {offset}", "day_before": f"start + {offset - 1}"}
        fields = (
            f"{sql.format(**indices)} AS {quoted(name)}"
            for name, sql in aggregates.items()
        )
        return f"struct({', '.join(fields)})"

    span_starts = F.sequence(F.lit(0), F.size(days) - 1, F.lit(_SPAN))
    grouped = df.withColumn("start", F.explode(span_starts)).groupBy(*keys, "start")
    spans_df = grouped.agg(
        F.expr(f"array({', '.join(map(build_day_sql, range(_SPAN)))}) AS span")
    )
    long_df = spans_df.withColumn("days", days).selectExpr(
        "*", "posexplode(span) AS (i, of_day)"
    )
    in_range_df = long_df.filter("start + i < size(days)")
    return in_range_df.selectExpr(*keys, "days[start + i] AS report_date", "of_day.*")


def sum_days(feeds: Feeds, ids: Sequence[str], aligned: bool = False) -> DataFrame:
    """Return the date and ``total`` for each ``ids``, ``feed`` and day column with a non-null cell.

    A total is null if none of its cells is numeric. Rows are summed before melting, so when few
    rows share their ids, the shuffle carries one wide row instead of one row per day.

    If ``aligned``, return one row per ``ids`` and day on which any feed has a non-null cell, with
    each feed's total in a column named after the feed.
    """
    packed_df = pack_days(feeds, ids).drop("days")
    if aligned:
        return _sum_aligned(packed_df, feeds, ids)
    n_days = max(len(day_columns(wide)) for wide in feeds.values()) or 1
    keys = [*ids, "feed"]

    def aggregate_by_day(template: str) -> Column:
        return F.expr(f"array({', '.join(map(template.format, range(n_days)))})")

    def sum_rows(df: DataFrame) -> DataFrame:
        amounts = F.transform("cells", whole_number).alias("amounts")
        non_null_flags = F.transform("cells", F.isnotnull).alias("filled")
        grouped = df.select(*keys, amounts, non_null_flags).groupBy(*keys)
        return grouped.agg(
            aggregate_by_day("sum(get(amounts, {}))").alias("totals"),
            aggregate_by_day("max(get(filled, {}))").alias("filled"),
        )

    sums_df = aggregate_high_cardinality(
        packed_df, ids, len(feeds) * (len(keys) + 2 * n_days), sum_rows
    )
    dated_df = sums_df.withColumn("days", feed_days(feeds))
    long_df = dated_df.selectExpr(
        *keys, "days", "filled", "posexplode(totals) AS (i, total)"
    )
    return long_df.filter("filled[i]").selectExpr(
        *keys, "get(days, i) AS report_date", "total"
    )


def _sum_aligned(df: DataFrame, feeds: Feeds, ids: Sequence[str]) -> DataFrame:
    """Sum all feeds in one aggregation over a shared calendar, to avoid grouping melted rows."""
    calendar = sorted(
        {day for wide in feeds.values() for day in day_columns(wide).values()}
    )
    days = F.split(F.lit(",".join(map(str, calendar))), ",").try_cast("array<date>")
    positions = feed_days(feeds, lambda wide: _day_positions(wide, calendar))
    position_sql = "get(positions, {day})"
    sums = {
        feed: f"sum(if(feed = '{feed}', get(amounts, {position_sql}), NULL))"
        for feed in feeds
    }
    sums["filled"] = f"max(get(cells, {position_sql}) IS NOT NULL)"

    def sum_rows(packed_df: DataFrame) -> DataFrame:
        parsed_df = packed_df.withColumn("amounts", F.transform("cells", whole_number))
        indexed_df = parsed_df.withColumn("positions", F.explode(positions))
        return aggregate_days(indexed_df, ids, days, sums)

    n_spans = len(calendar) // _SPAN + 1
    width = n_spans * (len(ids) + 1 + _SPAN * len(sums))
    return (
        aggregate_high_cardinality(df, ids, width, sum_rows)
        .filter("filled")
        .drop("filled")
    )


def melt_matching(
    wide: DataFrame,
    substring: str,
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Melt the columns whose name contains ``substring``, summing cells that share the same ids.

    All other columns are ids and are returned unchanged, whatever their names and types. Null ids
    are kept, and null cells are dropped. String cells are parsed as decimal numbers, and a sum is
    null if none of its cells is numeric. Rows are summed before melting, so the ids are shuffled
    once for all value columns. The ids are scanned once beforehand to size the tasks.
    """
    # Positional aliases avoid quoting and column name collisions.
    fields = {f"c{index}": field for index, field in enumerate(wide.schema)}
    ids = [alias for alias, field in fields.items() if substring not in field.name]
    id_names = [fields[alias].name for alias in ids]
    if len(ids) == len(fields):
        raise SchemaError(f"No column's name contains {substring!r}")
    if len({var_name.lower(), value_name.lower()} - set(map(str.lower, id_names))) < 2:
        raise SchemaError(
            f"The names {var_name} and {value_name} must be new and differ"
        )

    def sum_column(alias: str) -> Column:
        name = fields[alias].name
        data_type = fields[alias].dataType
        cell = F.col(alias)
        if not isinstance(data_type, NumericType | StringType):
            raise SchemaError(
                f"{name} holds {data_type.simpleString()}, which cannot be summed"
            )
        total = F.sum(
            decimal_number(cell) if isinstance(data_type, StringType) else cell
        )
        # Counts cost memory. Non-null cells sum to null only for strings and overflowing decimals.
        needs_count = isinstance(data_type, StringType | DecimalType)
        has_value = F.count(cell) > 0 if needs_count else total.isNotNull()
        return F.struct(
            F.lit(name).alias("name"), total.alias("total"), has_value.alias("filled")
        )

    cells = F.array(*(sum_column(alias) for alias in fields if alias not in ids)).alias(
        "cells"
    )
    aliased_df = wide.toDF(*fields)
    width = len(ids) + 2 * (len(fields) - len(ids))
    sums_df = aggregate_high_cardinality(
        aliased_df, ids, width, lambda df: df.groupBy(*ids).agg(cells)
    )
    long_df = sums_df.select(*ids, F.inline("cells"))
    return long_df.filter("filled").drop("filled").toDF(*id_names, var_name, value_name)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
