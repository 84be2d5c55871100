"""Tests for reshaping, type casting, ranking and window operators."""

import random
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from geopanel.operators import ranking, reshape
from geopanel.operators.reshape import (
    day_columns,
    select_day_range,
    melt_days,
    melt_matching,
    sum_cells,
)
from geopanel.operators.schema import SchemaError, conform_to_schema, require_columns
from geopanel.operators.timeseries import with_rolling_features
from geopanel.plans.panel.repair import repair_totals
from geopanel.sources.schemas import DATE, DOUBLE, INT, LONG, record
from tests.support import day, get_physical_plan, collect_sorted, settings, table


def test_day_columns_are_valid_dates_in_chronological_order(spark):
    names = [
        "d_10_1_20",
        "zone_20",
        "d_2_30_20",
        "d_03_09_20",
        "d_1_1_21",
        "d_1_1_1999",
    ]
    wide_df = table(spark, ", ".join(f"{name} string" for name in names), [])
    assert list(day_columns(wide_df)) == [
        "d_1_1_1999",
        "d_03_09_20",
        "d_10_1_20",
        "d_1_1_21",
    ]
    q4_df = select_day_range(wide_df, date(2020, 10, 1), date(2020, 12, 31))
    assert q4_df.columns == ["d_10_1_20", "zone_20", "d_2_30_20"]


def test_feeds_align_on_any_non_null_cell(spark):
    feeds = {
        "a": table(
            spark,
            "k string, d_3_1_20 string, d_3_2_20 string",
            [("x", "1", "n/a"), ("x", "2.9", None), (None, None, "4")],
        ),
        "b": table(spark, "k string, d_3_2_20 long, d_3_3_20 long", [(None, 5, None)]),
        "no_days": table(spark, "k string", [("y",)]),
    }
    cells_df = melt_days(feeds, ["k"])
    assert cells_df.count() == 8
    assert collect_sorted(sum_cells(cells_df, ["a", "b"], ["k"])) == [
        (None, day(2), 4, 5),
        ("x", day(1), 3, None),
        ("x", day(2), None, None),
    ]


def test_melt_variants_keep_populated_days_and_last_non_null_cells(spark):
    rows = [("x", "1", None), ("x", "2", None), ("y", "3", "n/a"), ("z", None, None)]
    feeds = {"a": table(spark, "k string, d_3_1_20 string, d_3_2_20 string", rows)}
    assert collect_sorted(reshape.melt_blanked_days(feeds, ["k"]).dropna()) == [
        ("x", "a", day(1), ""),
        ("y", "a", day(1), ""),
        ("y", "a", day(2), ""),
    ]
    assert collect_sorted(reshape.melt_last_days(feeds, ["k"])) == [
        ("x", "a", day(1), "1"),
        ("x", "a", day(1), "2"),
        ("y", "a", day(2), "n/a"),
    ]


def test_conform_casts_types_keeps_extra_columns_and_rejects_missing_columns(spark):
    raw_df = table(
        spark,
        "N string, small string, on string, extra string",
        [
            ("1.0E7", "3000000000", "2020-03-01", "kept"),
            ("1,204", "12.9", "March", None),
        ],
    )
    typed_df = conform_to_schema(raw_df, record(n=LONG, small=INT, on=DATE))
    assert typed_df.columns == ["n", "small", "on", "extra"]
    assert collect_sorted(typed_df) == [
        (None, 12, None, None),
        (10**7, None, day(1), "kept"),
    ]
    with pytest.raises(SchemaError, match="absent"):
        conform_to_schema(raw_df, record(n=LONG, absent=DOUBLE))


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="edges lacks .* dst, weight"):
        require_columns(table(spark, "SRC long", []), ["src", "dst", "weight"], "edges")


def test_row_numbers_and_running_totals_span_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), i) for i in range(500)]
    expected = sorted(rows, key=lambda row: (-(row[0] or 0), row[1]))
    scores_df = table(spark, "score long, id long", rows)
    order_by = [F.desc("score"), "id"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ranking.number_rows(scores_df, order_by)
        assert collect_sorted(numbered_df) == [
            (pos, *row) for pos, row in enumerate(expected, 1)
        ]
        assert "SinglePartition" not in get_physical_plan(numbered_df)
        totals_df = ranking.running_total(
            scores_df, order_by, F.col("id"), "total"
        ).orderBy(*order_by)
        assert [row.total for row in totals_df.collect()] == list(
            accumulate(i for _, i in expected)
        )


def test_number_rows_handles_empty_input(spark):
    assert ranking.number_rows(table(spark, "id long", []), ["id"]).collect() == []


def test_top_k_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(99).selectExpr("id % 2 AS k", "id")
    top_k_df = ranking.top_k_per_key(df, ["k"], ["id"], 2)
    assert collect_sorted(top_k_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = table(
        spark, "k long, at long, n long", [(1, 1, 10), (1, 2, None), (None, 1, 5)]
    )
    assert collect_sorted(ranking.latest_per_key(df, ["k"], ["at"])) == [
        (None, 1, 5),
        (1, 2, None),
    ]


def test_rolling_features_use_row_frames_and_ignore_changes_across_nulls(spark):
    observations = [
        (1, 0.0, 10),
        (2, 6.0, 15),
        (9, 0.0, 13),
        (10, 3.0, None),
        (11, 0.0, 50),
        (12, 0.0, 51),
    ]
    rows = [
        ("a", day(day_number), level, count)
        for day_number, level, count in observations
    ]
    rows.append(("b", day(2), 1.0, 99))
    daily_df = table(spark, "k string, report_date date, level double, n long", rows)
    features_df = with_rolling_features(daily_df, "k", ["n"], ["level"], {"three": 3})
    assert features_df.columns[2:] == [
        "level",
        "level_three",
        "n",
        "n_change",
        "n_three",
    ]
    assert [row[2:] for row in collect_sorted(features_df)] == [
        (0.0, 0.0, 10, 0, 0),
        (6.0, 3.0, 15, 5, 5),
        (0.0, 2.0, 13, -2, 3),
        (3.0, 3.0, 0, 0, 3),
        (0.0, 1.0, 50, 0, -2),
        (0.0, 1.0, 51, 1, 1),
        (1.0, 1.0, 99, 0, 0),
    ]
    assert (
        get_physical_plan(features_df).count("Exchange")
        == get_physical_plan(features_df).count("Sort")
        == 1
    )


def test_rolling_means_preserve_precision_after_large_value(spark):
    levels = [1e15, 1 / 3, None, 1 / 7, 0.0, 0.0, None, None]
    rows = [("a", day(day_number), level) for day_number, level in enumerate(levels)]
    daily_df = table(spark, "k string, report_date date, level double", rows)
    means = [
        row[-1]
        for row in collect_sorted(
            with_rolling_features(daily_df, "k", [], ["level"], {"m": 2})
        )
    ]
    assert means[2:5] == pytest.approx([1 / 3, 1 / 7, 1 / 14], abs=1e-15)
    assert means[5:] == [0.0, 0.0, None]


def test_melt_matching_preserves_id_columns_and_sums_mixed_type_values(spark):
    rows = [([1], 2, None, "1.5"), ([1], -2, None, None), ([1], None, "", "n/a")]
    wide_df = table(
        spark, "a array<int>, b int, c string, d string", [*rows, (None,) * 4]
    )
    wide_df = wide_df.toDF("cells", "x.*1", "X.*`", "2 x.*")
    long_df = melt_matching(wide_df, "x.*", "n", "name")
    assert long_df.dtypes[:2] == [("cells", "array<int>"), ("X.*`", "string")]
    assert long_df.columns[2:] == ["n", "name"]
    expected = [
        ([1], None, "2 x.*", 1.5),
        ([1], None, "x.*1", 0),
        ([1], "", "2 x.*", None),
    ]
    assert collect_sorted(long_df) == expected


def test_melt_matching_works_without_id_columns_and_rejects_invalid_arguments(spark):
    wide_df = table(
        spark, "v1 int, v2 long, on date", [(1, None, None), (2, None, None)]
    )
    assert collect_sorted(melt_matching(wide_df.drop("on"), "v")) == [("v1", 3)]
    assert collect_sorted(melt_matching(wide_df.drop("on").limit(0), "v")) == []
    for args, error_pattern in [
        (["w"], "No column"),
        (["v", "ON"], "new"),
        (["o"], "summed"),
    ]:
        with pytest.raises(SchemaError, match=error_pattern):
            melt_matching(wide_df, *args)


def test_repair_forward_fills_gaps_before_correcting_earlier_counts(spark):
    # The invalid values are synthetic.
    cells = [None, "5.9", "n/a", "3", "-1", "8"]
    day_schema = ", ".join(f"d_3_{n}_20 string" for n in range(6, 0, -1))
    rows = [(country, *reversed(cells)) for country in ("A", "A", None)]
    totals_df = repair_totals(
        {"deaths": table(spark, f"country_region string, {day_schema}", rows)}
    )
    expected = [
        (0, 0, 2, 0),
        (6, 6, 0, 2),
        (6, 0, 2, 2),
        (6, 0, 0, 0),
        (6, 0, 2, 0),
        (16, 10, 0, 0),
    ]
    assert collect_sorted(totals_df) == [
        ("deaths", "A", day(n), *row) for n, row in enumerate(expected, 1)
    ]


def test_repair_uses_per_feed_day_columns_regardless_of_values(spark):
    rows = [*[("", "4", "1", "7")] * 2, ("A", None, None, None), (None, "1", "2", "3")]
    day_schema = "d_3_1_20 string, d_3_3_20 string, d_03_03_20 string"
    feeds = {
        "long": table(spark, f"country_region string, {day_schema}", rows),
        "short": table(
            spark, "country_region string, d_3_2_20 long", [("A", 5), ("A", -5)]
        ),
        "empty": table(spark, f"country_region string, {day_schema}", []),
    }
    assert collect_sorted(repair_totals(feeds)) == [
        ("long", "", day(1), 2, 0, 0, 2),
        ("long", "", day(3), 2, 0, 0, 0),
        ("long", "", day(3), 14, 12, 0, 0),
        ("long", "A", day(1), 0, 0, 1, 0),
        *[("long", "A", day(3), 0, 0, 1, 0)] * 2,
        ("short", "A", day(2), 5, 0, 1, 0),
    ]
    assert collect_sorted(repair_totals({"empty": feeds["empty"]})) == []
