"""Test the column expressions. All malformed input strings are synthetic."""

import csv
import random
from datetime import date

from pyspark.sql import functions as F

from geopanel.functions.csv_text import content_lines, field_value, split_fields
from geopanel.functions.dates import iso_date, us_date, us_date_label
from geopanel.functions.geo import haversine_km, is_valid_position
from geopanel.functions.numbers import (
    decimal_number,
    per_capita,
    row_sum,
    safe_ratio,
    whole_number,
)
from geopanel.functions.series import forward_fill, suffix_min
from tests.support import table


def apply(spark, function, inputs, schema="a string") -> dict:
    """Evaluate a column function on each input and return a mapping from input to result."""
    rows = [args if isinstance(args, tuple) else (args,) for args in inputs]
    df = table(spark, schema, rows)
    results = df.select(function(*map(F.col, df.columns))).collect()
    return {args: row[0] for args, row in zip(inputs, results)}


def test_whole_number_truncates_all_decimal_formats(spark):
    expected = {
        "12": 12,
        " 12 ": 12,
        "+012": 12,
        "12.": 12,
        "12.9": 12,
        "-12.9": -12,
        ".5": 0,
        "1.2E1": 12,
        "1.0e7": 10_000_000,
        "1299e-2": 12,
        "0e999": 0,
        "1e-999999999": 0,
        "0" * 40 + "7": 7,
        "2." + "9" * 40: 2,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    assert apply(spark, whole_number, expected) == expected


def test_invalid_numeric_strings_parse_to_null(spark):
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "1,204",
        "12*",
        "1 2",
        "0x1F",
    ]
    invalid += ["1d", "12\n", "\t12", "١٢", "1e999", "1e99999999999"]
    assert set(apply(spark, decimal_number, invalid).values()) == {None}
    out_of_range = ["9223372036854775808", "1e19"]
    assert set(apply(spark, whole_number, invalid + out_of_range).values()) == {None}


def test_decimal_number_preserves_fractional_part(spark):
    expected = {" -1.5 ": -1.5, "+.25": 0.25, "1.2E4": 12000.0, "007": 7.0}
    assert apply(spark, decimal_number, expected) == expected


def test_ratios_handle_zero_and_null(spark):
    rates = {
        (1, 4): 0.25,
        (5, 4): 1.25,
        (None, 0): 0.0,
        (None, 4): None,
        (1, None): None,
    }
    assert apply(spark, safe_ratio, rates, "a long, b long") == rates
    incidence = {(5, 2000): 2.5, (5, 0): None, (5, None): None, (2**62, 2**62): 1000.0}
    assert apply(spark, per_capita, incidence, "a long, b long") == incidence


def test_row_sum_propagates_nulls(spark):
    expected = {(1, 2): 3, (1, None): None}
    assert (
        apply(spark, lambda *terms: row_sum(terms), expected, "a long, b long")
        == expected
    )


def test_dates_must_be_valid_and_match_format(spark):
    us = {
        "3/9/20": date(2020, 3, 9),
        "02/29/20": date(2020, 2, 29),
        "1/1/99": date(2099, 1, 1),
    }
    us |= dict.fromkeys(
        ["2/29/21", "13/1/20", "0/1/20", "3/9/2020", " 3/9/20", "Lat", None]
    )
    assert apply(spark, us_date, us) == us
    iso = {"2020-02-29": date(2020, 2, 29)}
    iso |= dict.fromkeys(
        ["2020-02-30", "2020-2-9", "2020-02-09 ", "2020-02-09T00", "2020"]
    )
    assert apply(spark, iso_date, iso) == iso
    labels = {date(2020, 2, 9): "02/09/20"}
    assert apply(spark, us_date_label, labels, "a date") == labels


def test_haversine_truncates_and_handles_antimeridian_and_poles(spark):
    expected = {
        (0.0, 0.0, 0.0, 0.005): 0,
        (0.0, 0.0, 0.0, 6.29): 699,
        (0.0, 0.0, 0.0, 6.3): 700,
        (0.0, 179.5, 0.0, -179.5): 111,
        (89.0, 0.0, 89.0, 180.0): 222,
        (0.0, 0.0, 0.0, 180.0): 20015,
        (12.0, 34.0, -12.0, -146.0): 20015,
        (None, 0.0, 0.0, 1.0): None,
    }
    schema = "a double, b double, c double, d double"
    assert apply(spark, haversine_km, expected, schema) == expected


def test_out_of_range_coordinates_are_invalid(spark):
    positions = [
        (0.0, 0.0),
        (-90.0, 180.0),
        (90.1, 0.0),
        (0.0, -181.0),
        (float("nan"), 0.0),
    ]
    actual = apply(spark, is_valid_position, positions, "a double, b double")
    assert list(actual.values()) == [True, True, False, False, False]


def test_field_parsing_matches_csv_module_on_random_lines(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('a é,,""\\', k=rng.randint(1, 9))) for _ in range(2000)
    }
    expected = {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }
    fields = apply(
        spark, lambda line: F.transform(split_fields(line), field_value), expected
    )
    assert fields == expected


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'x,""' * 20_000 + '",end'
    fields = apply(
        spark, lambda text: F.transform(split_fields(text), field_value), [line]
    )
    assert fields[line] == ['x,"' * 20_000, "end"]


def test_content_lines_skips_blank_lines(spark):
    expected = {
        "a\r\n\r\n  \nb\n": ["a", "b"],
        "a\rb\n\t": ["a\rb", "\t"],
        "": [],
        None: [],
    }
    assert apply(spark, content_lines, expected) == expected


def test_forward_fill_and_suffix_min_on_varying_array_lengths(spark):
    rng = random.Random(8)
    series = [rng.choices([1, 4, 9, *[None] * n], k=n) for n in range(40)]
    filled_col = forward_fill(F.col("a"), start=7)
    df = table(spark, "a array<int>", zip(series)).select(
        "a", filled_col, suffix_min(filled_col)
    )
    for values, filled, suffix_mins in df.collect():
        prefixes = [
            [7, *(v for v in values[: i + 1] if v is not None)]
            for i in range(len(values))
        ]
        assert filled == [prefix[-1] for prefix in prefixes]
        assert suffix_mins == [min(filled[i:]) for i in range(len(filled))]
