"""Test that approximate jobs stay within their error bounds relative to exact results."""

import pandas as pd
import pytest
from meterspark.plans.profiling import queries, sketches
from tests.support import connect_duckdb, run_reference_sql, collect_sorted_tuples


def test_approx_reading_quantiles(spark, data_dir):
    readings_pdf = (
        run_reference_sql("wide_readings", data_dir)
        .to_pandas()
        .dropna(subset="meter_reading")
    )
    groups = dict(list(readings_pdf.groupby(["site_id", "meter_type"]).meter_reading))
    result = collect_sorted_tuples(queries.approx_reading_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, p) for key in groups for p in (1, 25, 50, 75, 99)
    ]
    for site_id, meter_type, percentile, count, estimate in result:
        values = groups[site_id, meter_type]
        assert count == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1


def test_approx_active_buildings(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT split, ts::DATE, count(*), count(DISTINCT building_id),
               count(DISTINCT (building_id, meter)) FILTER (meter IS NOT NULL)
        FROM (SELECT 'train' AS split, * FROM readings_train
              UNION ALL BY NAME SELECT 'test' AS split, * FROM readings_test)
        WHERE ts IS NOT NULL GROUP BY ALL ORDER BY ALL
        """)
    result = collect_sorted_tuples(queries.approx_active_buildings(spark, data_dir))
    for estimated, expected in zip(result, exact_counts.fetchall(), strict=True):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_high_cardinality_distinct_counts_ignore_duplicates_and_order(spark):
    readings_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id div 2 AS building_id",
        "int(id % 2) AS meter",
        "TIMESTAMP_NTZ '2016-01-01' AS ts",
    )
    [baseline] = collect_sorted_tuples(sketches.estimate_daily_activity(readings_df))
    [with_duplicates] = collect_sorted_tuples(
        sketches.estimate_daily_activity(readings_df.union(readings_df).repartition(5))
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((100_000, 200_000), rel=0.05)
    )


def test_approx_frequent_readings(spark, data_dir):
    readings_pdf = run_reference_sql("marked_readings", data_dir).to_pandas()
    counts = readings_pdf.groupby(["meter_type", "meter_reading"]).size()
    expected = counts[counts >= 0.002 * counts.groupby("meter_type").transform("sum")]
    result = queries.approx_frequent_readings(spark, data_dir).toPandas()
    actual = result.set_index(
        ["meter_type", "meter_reading"]
    ).count_estimate.sort_index()
    pd.testing.assert_series_equal(actual, expected, check_names=False)
