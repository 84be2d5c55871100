"""Test that melts balance groups across tasks and return the same rows for any partitioning."""

import random
from collections import Counter

import pytest

from geopanel.operators import grouping, skew
from geopanel.operators.reshape import melt_days, melt_matching, sum_cells
from geopanel.plans.panel.merge import place_totals, build_province_counts
from geopanel.plans.panel.repair import repair_totals
from geopanel.sources.day_headers import DayHeaders
from tests.support import (
    day,
    sort_rows,
    get_operator_metrics,
    get_physical_plan,
    collect_sorted,
    table,
)


def get_shuffled_row_counts(df) -> list[int]:
    return get_operator_metrics(df, "Exchange", "shuffleRecordsWritten")


def test_high_cardinality_melt_skips_map_side_aggregation(spark):
    value_exprs = [f"{n} AS v{n}" for n in range(10)]
    long_df = melt_matching(
        spark.range(0, 1_000_000, numPartitions=2).selectExpr("id", *value_exprs), "v"
    )
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(long_df).split("Exchange")
    assert "Aggregate" in post_shuffle_plan
    assert "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("n_ids", [10_000, 40_000])
def test_partition_size_stays_bounded_as_key_count_grows(spark, monkeypatch, n_ids):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 3_000)
    long_df = melt_matching(spark.range(n_ids).selectExpr("id", "1 AS v"), "v")
    sizes = (
        long_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in sizes) == n_ids
    assert max(row["count"] for row in sizes) < 1_300


def test_hot_keys_are_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 300)
    key_expr = "CASE WHEN id < 1000 THEN id % 500 WHEN id < 5000 THEN -1 END AS k"
    long_df = melt_matching(
        spark.range(0, 8_000, numPartitions=4).selectExpr(key_expr, "1 AS v"), "v"
    )
    hot_key_rows = [(None, "v", 3_000), (-1, "v", 4_000)]
    assert collect_sorted(long_df) == [
        *hot_key_rows,
        *((k, "v", 2) for k in range(500)),
    ]
    assert sum(get_shuffled_row_counts(long_df)) <= 1_000 + 2 * 4


def make_daily_rows(spark, n_rows: int, key_expr: str, n_days: int):
    date_expr = f"date_add(DATE '2020-03-01', int(id % {n_days})) AS on"
    return spark.range(0, n_rows, numPartitions=2).selectExpr(
        f"{key_expr} AS k", date_expr, "1 AS v"
    )


def test_series_rows_are_colocated_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 8_000)
    long_df = melt_matching(make_daily_rows(spark, 40_000, "id DIV 10", n_days=10), "v")
    key_partitions = long_df.selectExpr("k", "spark_partition_id() AS task").collect()
    assert len(key_partitions) == 40_000
    assert len(set(key_partitions)) == 4_000
    assert (
        max(Counter(partition_id for _, partition_id in key_partitions).values())
        < 2_000 * 1.1
    )


def test_oversized_series_are_partitioned_by_day(spark, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 4_000)
    long_df = melt_matching(
        make_daily_rows(spark, 10_000, "id DIV 5000", n_days=5_000), "v"
    )
    partition_sizes = Counter(long_df.selectExpr("spark_partition_id()").collect())
    assert partition_sizes.total() == 10_000
    assert max(partition_sizes.values()) < 1_300


def test_hot_series_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 8_000)
    long_df = melt_matching(
        make_daily_rows(spark, 15_000, "if(id < 10000, id DIV 10, NULL)", 10), "v"
    )
    totals = [(None, 500), *((k, 1) for k in range(1_000))]
    assert collect_sorted(long_df) == [
        (k, day(n), "v", total) for k, total in totals for n in range(1, 11)
    ]
    assert sum(get_shuffled_row_counts(long_df)) <= 10_000 + 2 * 10


def test_series_preserve_null_keys_and_sum_duplicates(spark, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 3_000)
    keys = [
        (k, date)
        for k in (None, "", *map(str, range(400)))
        for date in (None, day(1), day(2))
    ]
    value_rows = [(1, None, None), (-1, "n/a", None), (None, None, None)]
    rows = [(*key, *values) for values in value_rows for key in keys] + [
        ("x", None, None, None, None)
    ]
    wide_df = table(spark, "k string, on date, v1 int, v2 string, v3 double", rows)
    sums = [("v1", 0), ("v2", None)]
    assert collect_sorted(melt_matching(wide_df, "v")) == sort_rows(
        (*key, *s) for key in keys for s in sums
    )


def test_low_cardinality_keys_are_aggregated_before_shuffle(spark):
    wide_df = spark.range(0, 9_000, numPartitions=2).selectExpr("id % 3 AS k", "1 AS v")
    long_df = melt_matching(wide_df, "v")
    assert collect_sorted(long_df) == [(k, "v", 3_000) for k in range(3)]
    assert get_shuffled_row_counts(long_df) == [6]


@pytest.mark.parametrize(
    "equal_ids",
    [
        "if(id % 2 = 0, 0D, double('-0'))",
        "array(if(id % 2 = 0, 0D, double('-0')), double('NaN'))",
        "if(id % 2 = 0, map(1, 2, 3, 4), map(3, 4, 1, 2))",
        "collate(if(id % 2 = 0, 'a', 'A'), 'UTF8_LCASE')",
    ],
)
def test_equal_keys_of_any_type_are_grouped_together(spark, monkeypatch, equal_ids):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 40)
    wide_df = spark.range(200).selectExpr(
        "least(id DIV 2, 50) AS k", f"{equal_ids} AS j", "1 AS v"
    )
    totals = melt_matching(wide_df, "v").select("k", "value")
    assert collect_sorted(totals) == [*((k, 2) for k in range(50)), (50, 100)]


@pytest.fixture(params=[1_000, 1_000_000], ids=["many_places", "few_places"])
def any_task_size(request, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", request.param)


@pytest.fixture
def provinces(spark):
    """Return a wide DataFrame with 100 provinces and 30 day columns."""
    columns = [
        "country_region",
        "province_state",
        "lat",
        *(f"d_3_{n}_20" for n in range(1, 31)),
    ]
    rows = [
        ("A", str(province), str(province), *map(str, range(1, 31)))
        for province in range(100)
    ]
    return table(spark, ", ".join(f"{name} string" for name in columns), rows)


def test_place_totals_shuffle_one_row_per_place(provinces, any_task_size):
    totals = place_totals(
        {"deaths": provinces}, {"deaths": DayHeaders("20", "d_%m_%d_%y")}
    )
    assert collect_sorted(totals) == sort_rows(
        ("deaths", "A", str(lat), None, f"d_3_{n}_20", day(n), n)
        for lat in range(100)
        for n in range(1, 31)
    )
    assert get_shuffled_row_counts(totals) == [100]


def test_large_feeds_are_aligned_by_province_without_shuffling_melted_rows(
    provinces, monkeypatch
):
    monkeypatch.setattr(skew, "_UNSPLIT_SCAN_BYTES", 0)
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 1_000)
    counts = build_province_counts({"confirmed": provinces, "deaths": provinces})
    assert len(counts.collect()) == 3_000
    assert get_shuffled_row_counts(counts) == [200]


def test_feeds_are_aligned_before_melting(provinces, any_task_size):
    counts = build_province_counts(
        dict.fromkeys(["confirmed", "deaths", "recovered"], provinces)
    )
    assert collect_sorted(counts) == sort_rows(
        ("A", str(province), day(n), n, n, n)
        for province in range(100)
        for n in range(1, 31)
    )
    # 3 feeds x 100 provinces x 3 date buckets covering the 30 days.
    assert (
        max(get_operator_metrics(counts, "HashAggregate", "numOutputRows"))
        <= 3 * 100 * 3
    )


def test_skewed_province_does_not_shuffle_melted_rows(spark, monkeypatch):
    monkeypatch.setattr(grouping, "VALUES_PER_TASK", 5_000)
    key_exprs = [
        "'A' AS country_region",
        "if(id < 100, string(id), NULL) AS province_state",
    ]
    value_exprs = [f"'1' AS d_3_{n}_20" for n in range(1, 31)]
    wide_df = spark.range(0, 500, numPartitions=2).selectExpr(*key_exprs, *value_exprs)
    counts = build_province_counts({"confirmed": wide_df, "deaths": wide_df})
    totals = [(None, 400), *((str(province), 1) for province in range(100))]
    assert collect_sorted(counts) == sort_rows(
        ("A", province, day(n), total, total)
        for province, total in totals
        for n in range(1, 31)
    )
    # Each feed shuffles 100 unskewed rows, plus 3 date buckets x 2 tasks for the hot key.
    assert sum(get_shuffled_row_counts(counts)) <= 2 * (100 + 3 * 2)


def test_feed_alignment_handles_null_provinces_duplicates_and_dirty_values(
    spark, any_task_size
):
    # The dirty values are synthetic.
    values = [
        None,
        None,
        None,
        None,
        "",
        "n/a",
        " 12 ",
        "-2.9",
        "0",
        "9007199254740993",
    ]
    places = [(c, p) for c in ("A", "a", "", None) for p in (None, "", "p", "p ", "P")]
    day_cols_by_feed = {
        "a": [*(f"d_3_{n}_20" for n in range(31, 0, -1)), "d_03_14_20", "d_3_14_2020"],
        "b": [
            *(f"d_{m}_{n}_2020" for m in (2, 3, 4) for n in range(1, 29, 2)),
            "d_3_15_20",
        ],
        "empty": ["d_3_1_20", "d_1_1_21"],
    }
    places_by_feed = {"a": places[:12] + places[:7], "b": places[3:], "empty": []}
    id_cols = ["country_region", "province_state"]
    rng = random.Random(2)
    feeds = {
        feed: table(
            spark,
            ", ".join(f"{name} string" for name in [*id_cols, *day_cols]),
            [
                (*place, *rng.choices(values, k=len(day_cols)))
                for place in places_by_feed[feed]
            ],
        )
        for feed, day_cols in day_cols_by_feed.items()
    }
    counts = build_province_counts(feeds)
    long_df = melt_days(feeds, id_cols).filter("country_region IS NOT NULL")
    assert counts.columns == ["country", "province_state", "report_date", *feeds]
    assert collect_sorted(counts) == collect_sorted(
        sum_cells(long_df, list(feeds), id_cols)
    )
    assert collect_sorted(build_province_counts({"empty": feeds["empty"]})) == []


def test_repair_shuffles_only_partial_sums_per_date_bucket(spark, provinces, tmp_path):
    provinces.repartition(2).write.parquet(str(tmp_path / "feed"))
    wide_df = spark.read.parquet(str(tmp_path / "feed"))
    totals = repair_totals({"confirmed": wide_df, "deaths": wide_df})
    assert collect_sorted(totals) == [
        (feed, "A", day(n), 100 * n, 100 if n > 1 else 0, 0, 0)
        for feed in ("confirmed", "deaths")
        for n in range(1, 31)
    ]
    (n_rows,) = get_shuffled_row_counts(totals)
    # 2 feeds x 2 files x 3 date buckets covering the 30 days.
    assert n_rows <= 2 * 2 * 3


def test_repair_distributes_identical_country_series_across_partitions(
    spark, monkeypatch
):
    repartitioned_dfs = []

    def spy_spread(df, *keys):
        repartitioned_dfs.append(skew.spread(df, *keys))
        return repartitioned_dfs[-1]

    monkeypatch.setattr("geopanel.plans.panel.repair.spread", spy_spread)
    countries = ["", *map(str, range(299))]
    rows = [(country, "0", None) for country in [None, *countries]] * 2
    wide_df = table(
        spark, "country_region string, d_3_1_20 string, d_3_2_20 string", rows
    )
    assert collect_sorted(repair_totals({"deaths": wide_df})) == sort_rows(
        ("deaths", country, day(n), 0, 0, n_filled, 0)
        for country in countries
        for n, n_filled in [(1, 0), (2, 2)]
    )
    partition_sizes = Counter(
        repartitioned_dfs[0].selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_wide_aggregation_matches_melted_aggregation(spark, any_task_size):
    # The dirty values are synthetic.
    values = [
        None,
        None,
        None,
        "",
        "n/a",
        " 12 ",
        "-2.9",
        "1.2E1",
        "0",
        "9007199254740993",
    ]
    places = [("A", None)] * 40 + [
        (c, f"p{n % 20}") for c in ("A", "a", None) for n in range(30)
    ]
    day_cols_by_feed = {
        "a": ["d_3_2_20", "d_3_1_20", "d_03_01_20"],
        "b": ["d_3_2_20", "d_3_4_20"],
        "c": [],
    }
    id_cols = ["country_region", "province_state"]
    rng = random.Random(1)
    feeds = {
        feed: table(
            spark,
            ", ".join(f"{name} string" for name in [*id_cols, *day_cols]),
            [(*place, *rng.choices(values, k=len(day_cols))) for place in places],
        )
        for feed, day_cols in day_cols_by_feed.items()
    }
    long_df = melt_days(feeds, id_cols).filter("country_region IS NOT NULL")
    assert collect_sorted(build_province_counts(feeds)) == collect_sorted(
        sum_cells(long_df, list(feeds), id_cols)
    )
    assert collect_sorted(build_province_counts({"c": feeds["c"]})) == []
