"""Test quantiles, row indexes, cutoffs and running totals against a single-node sort."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from meterspark.operators import ordering
from meterspark.operators.distributions import compute_histograms, compute_bins
from meterspark.operators.intervals import flatten_intervals
from meterspark.operators.quantiles import compute_box_plot_stats, exact_quantiles
from meterspark.plans.datasets.queries import sample_readings, sort_readings
from meterspark.sources.tables import Tables
from meterspark.plans.profiling.meters import compute_summary_statistics
from tests.support import (
    assert_same_rows,
    at,
    frame,
    count_records_read,
    collect_sorted_tuples,
)

QUANTILES = {f"q{step}": Fraction(step, 6) for step in range(7)}


@pytest.mark.parametrize("max_cell_rows", [1, 10**6])
def test_weighted_quantiles_match_quantiles_of_repeated_values(spark, max_cell_rows):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(0, 20, 300) * rng.choice([-1, 0, 1], 300),
        "narrow": 1013 + rng.integers(0, 50, 300) * 1e-11,
        "tied": rng.choice([-0.0, 0.0, 0.1], 40),
        "single": np.array([4.0]),
        None: rng.normal(size=7),
    }
    weights = {name: rng.integers(1, 4, len(values)) for name, values in groups.items()}
    rows = [
        (name, *pair) for name in groups for pair in zip(groups[name], weights[name])
    ]
    rows += [("wide", None, 5), ("wide", 1e300, 0), ("only nulls", None, 1)]
    df = frame(spark, rows, "name string, value double, weight long")

    result = exact_quantiles(
        df, ["name"], "value", QUANTILES, "weight", max_cell_rows
    ).collect()
    assert {row.name for row in result} == set(groups)
    for name, count, *quantiles in result:
        repeated = np.repeat(groups[name], weights[name])
        assert count == len(repeated)
        expected = np.interp(
            np.arange(7) * (count - 1) / 6, np.arange(count), np.sort(repeated)
        )
        np.testing.assert_allclose(
            quantiles, expected, rtol=1e-15 if name == "narrow" else 1e-11
        )


def test_box_plot_stats(spark):
    df = frame(
        spark, [("a", v) for v in (1, 2, 3, 4, 100, None)], "name string, value double"
    )
    assert collect_sorted_tuples(compute_box_plot_stats(df, ["name"], "value")) == [
        ("a", 5, 2, 3, 4, 1, 4, 1)
    ]


def test_histograms_include_max_in_last_bin_and_pad_constant_range(spark):
    df = frame(
        spark, [(v, 7) for v in (0, 1, 2, 3, 4, None)], "a double, b int, c double"
    )
    assert collect_sorted_tuples(
        compute_histograms(df, compute_bins(df, {"a": 2, "b": 2, "c": 2}))
    ) == [
        ("a", 0, 0, 2, 2),
        ("a", 1, 2, 4, 3),
        ("b", 0, 6.5, 7, 0),
        ("b", 1, 7, 7.5, 6),
    ]


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([at(hour) for hour in range(10)], at(8)),
        ([at(microseconds=n) for n in range(10)], at(microseconds=8)),
        ([at(days=n) for n in range(9)] + [None], at(days=8)),
        ([at(1), at(2), None, None, None], at(2)),
        ([at(1)], at(1)),
        ([None], None),
    ],
)
def test_find_timestamp_at_quantile(spark, times, expected):
    df = frame(spark, [(time,) for time in times], "ts timestamp_ntz")
    rows_before = sum(time < expected for time in times if time)
    assert ordering.find_timestamp_at_quantile(df, 0.8) == (
        expected,
        rows_before,
        len(times),
    )


def test_quantile_search_stops_at_day_boundary_within_tolerance(spark):
    df = frame(spark, [(at(hour),) for hour in range(100)], "ts timestamp_ntz")
    assert ordering.find_timestamp_at_quantile(df, 0.8, tolerance=0.1) == (
        at(72),
        72,
        100,
    )
    assert ordering.find_timestamp_at_quantile(df, 0.8, tolerance=0.05) == (
        at(80),
        80,
        100,
    )


def test_duplicate_rows_get_consecutive_indexes_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 4000, 1, 16).select(least("id", lit(100)).alias("value"))
    indexed_df = ordering.with_row_index(df, ["value"], "position")
    assert collect_sorted_tuples(indexed_df) == [(n, min(n, 100)) for n in range(4000)]
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                indexed_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1500
    )


def test_sorted_readings_are_written_in_order(spark, odd_dir, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    count = sort_readings(spark, odd_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "sorted_readings").glob("*.parquet"))
    assert len(files) > 1
    assert [n for path in files for n in pq.read_table(path)[0].to_pylist()] == list(
        range(count)
    )


def test_top_k_breaks_ties_by_lowest_key(spark):
    df = frame(spark, [(4, 1.0), (3, 5.0), (2, 5.0), (1, 1.0)], "id int, score double")
    assert collect_sorted_tuples(ordering.top_k(df, 3, col("score"), "id")) == [
        (1, 2, 5),
        (2, 3, 5),
        (3, 1, 1),
    ]


def test_repeat_rows_handles_zero_and_large_counts(spark):
    large_count = 2 * ordering.COPIES_PER_TASK + 1
    df = frame(
        spark, [("a", 0), ("b", 2), ("c", large_count)], "name string, copies long"
    )
    repeated_df = ordering.repeat_rows(df, "copies")
    assert collect_sorted_tuples(repeated_df.groupBy("name").count()) == [
        ("b", 2),
        ("c", large_count),
    ]


def test_sample_is_uniform_and_independent_of_partitioning(spark, sample_dir):
    readings_df = Tables(spark, sample_dir).readings("test")
    sample_df = sample_readings(spark, sample_dir)
    assert_same_rows(
        sample_df,
        ordering.deterministic_sample(readings_df.repartition(5, "ts"), 1000, "row_id"),
    )
    assert sample_df.distinct().count() == 1000
    assert sample_df.exceptAll(readings_df).isEmpty()
    sample_pdf = sample_df.toPandas()
    population_pdf = readings_df.toPandas()
    for column in ("meter", "building_id", "ts"):
        frequencies = [
            pdf[column].value_counts(normalize=True)
            for pdf in (sample_pdf, population_pdf)
        ]
        diffs = frequencies[0].sub(frequencies[1], fill_value=0).sort_index()
        assert max(diffs.abs().max(), diffs.cumsum().abs().max()) < 0.08


def test_sampling_small_table_returns_all_rows(spark, odd_dir):
    assert_same_rows(
        sample_readings(spark, odd_dir), Tables(spark, odd_dir).readings("test")
    )


def test_flatten_intervals_assigns_min_label_to_each_point(spark):
    rng = np.random.default_rng(3)
    rows = [
        (
            key,
            int(start),
            int(start + rng.integers(-2, max_length)),
            int(rng.integers(500)),
        )
        for key, max_length in (("sparse", 5), ("nested", 300), (None, 40))
        for start in rng.integers(0, 300, 120)
    ]
    intervals_df = frame(spark, rows, "key string, start int, end int, label int")
    segments = collect_sorted_tuples(flatten_intervals(intervals_df, ["key"], "label"))
    points = [
        ((key, n), label)
        for key, start, end, label in segments
        for n in range(start, end)
    ]
    expected = {
        (key, point): label
        for key, start, end, label in sorted(rows, key=lambda row: -row[3])
        for point in range(start, end)
    }
    assert (len(points), dict(points)) == (len(expected), expected)


def test_summary_statistics_scan_readings_twice(spark):
    readings_df = spark.range(300_000).selectExpr(
        "id % 3 AS building_id", "0 AS meter", "100 + id / 3000 AS meter_reading"
    )
    records_read = count_records_read(
        spark, lambda: compute_summary_statistics(readings_df).collect()
    )
    assert 2 <= records_read / 300_000 < 2.2
