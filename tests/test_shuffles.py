"""Test that jobs over all readings minimize shuffles and only shuffle narrow rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from meterspark import catalog
from meterspark.functions.timestamps import from_epoch_hour
from meterspark.operators import blocks, joins
from meterspark.plans.datasets import combining
from meterspark.plans.forecasting.model import InputBuilder
from meterspark.plans.quality import validation
from meterspark.plans.weather.preparation import impute
from meterspark.schemas import SITE_HOUR_KEY
from meterspark.sources.storage import materialize
from meterspark.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at,
    frame,
    get_shuffle_columns,
    run_reference_sql,
    stored_shuffles,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def check_job_and_get_shuffle_columns(spark, job_name, data_dir):
    """Assert that a job matches its reference SQL and return the columns of each shuffle."""
    with stored_shuffles() as shuffles:
        assert_same_rows(
            catalog.get_jobs()[job_name](spark, data_dir),
            run_reference_sql(job_name, data_dir),
        )
    return shuffles


def test_model_inputs_join_category_codes_after_shuffle(spark, odd_dir, set_conf):
    readings_df, buildings_df, weather_df = Tables(spark, odd_dir).inputs()
    inputs = (
        readings_df,
        buildings_df,
        materialize(combining.hourly_weather(weather_df)),
    )
    builder = InputBuilder.fit(*inputs)
    shuffled_dfs = [builder.training_rows(*inputs), builder.build(*inputs)]
    reading_shuffles = [
        columns
        for columns in get_shuffle_columns(*shuffled_dfs)
        if "meter_reading" in columns
    ]
    assert reading_shuffles
    assert not {"building_code", "square_feet", "air_temperature"} & set().union(
        *reading_shuffles
    )
    training_table, scoring_table = [df.toArrow() for df in shuffled_dfs]
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert_same_rows(training_table, builder.training_rows(*inputs))
    assert_same_rows(scoring_table, builder.build(*inputs))


def test_weather_imputation_uses_one_shuffle_unless_site_exceeds_row_limit(
    spark, odd_dir, monkeypatch
):
    weather_df = Tables(spark, odd_dir).weather()
    colocated_df = impute(weather_df)
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 2)
    distributed_df = impute(weather_df)
    assert [len(get_shuffle_columns(df)) for df in (colocated_df, distributed_df)] == [
        1,
        2,
    ]
    assert_same_rows(colocated_df, distributed_df)


def test_dimension_and_weather_join_spreads_hot_key_and_matches_plain_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    id_col, is_hot = col("id"), col("id") % 2 == 0
    readings_df = spark.range(4000).select(
        when(is_hot, 7).when(id_col % 53 > 0, id_col % 13).alias("building_id"),
        from_epoch_hour(when(is_hot, 5).when(id_col % 47 > 0, id_col % 501)).alias(
            "ts"
        ),
        id_col.alias("row_id"),
    )
    building_rows = [(n, n % 3, n) for n in range(10)] + [
        (1, 1, 1),
        (2, 0, 9),
        (11, None, 4),
    ]
    buildings_df = frame(
        spark, building_rows, "building_id int, site_id int, floor_count int"
    )
    weather_df = spark.range(900).select(
        (id_col % 2).alias("site_id"),
        from_epoch_hour(floor(id_col / 2)).alias("ts"),
        "id",
    )
    wide_df = combining.join_dimension_and_weather(
        readings_df, buildings_df, ["building_id"], weather_df
    )
    expected_df = readings_df.join(buildings_df, "building_id", "left").join(
        weather_df, ["site_id", "ts"], "left"
    )
    assert_same_rows(wide_df, expected_df.select(wide_df.columns))
    assert (
        max(n for _, n in wide_df.groupBy(spark_partition_id()).count().collect())
        < 1000
    )


@pytest.mark.parametrize(
    ("threshold", "options"), [("-1", {}), ("10m", {"by_site": True})]
)
def test_weather_join_keeps_each_meter_in_few_partitions(
    spark, set_conf, threshold, options
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    set_conf("spark.sql.shuffle.partitions", "48")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_col = col("id")
    weather_df = spark.range(20_000).select(
        (id_col % 20).alias("site_id"),
        from_epoch_hour(floor(id_col / 20)).alias("ts"),
        "id",
    )
    readings_df = weather_df.select(
        col("site_id").alias("building_id"), "site_id", "ts"
    )
    joined = combining.join_weather(readings_df, weather_df, **options)
    joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined.id) == list(range(20_000))
    assert joined.groupby("building_id").task.nunique().max() <= 16


def test_validation_counts_duplicates_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    rows = [(1, 0, at(n), 0.0) for n in range(4000)]
    rows += [(1, 0, at(), 0.0)] * 1000 + [(1, 0, at(1), -0.0), (1, 0, at(), 2.0)]
    input_dir = write_tables(tmp_path / "data", readings_train=rows, buildings=[(1, 1)])
    counts_df = catalog.get_jobs()["validate_readings"](
        spark, input_dir, str(tmp_path / "output")
    )
    assert collect_sorted_tuples(counts_df) == [(1, "repeat", 1001), (1, "valid", 4001)]
    files = (tmp_path / "output" / "valid").glob("part-*")
    assert max(pq.read_metadata(path).num_rows for path in files) < 300


@pytest.mark.parametrize("name", ["combine_train"])
def test_building_and_weather_columns_are_joined_after_shuffle(spark, odd_dir, name):
    shuffles = check_job_and_get_shuffle_columns(spark, name, odd_dir)
    reading_shuffles = [columns for columns in shuffles if "meter_reading" in columns]
    assert reading_shuffles
    assert not {"primary_use", "square_feet", "air_temperature"} & set().union(
        *reading_shuffles
    )


@pytest.fixture(scope="module")
def by_building_dir(tmp_path_factory):
    """Return a data directory with readings sorted by building, then by descending timestamp."""
    keys = [
        (building, 0, at(hour)) for building in range(6) for hour in range(47, -1, -1)
    ]
    weather_rows = [
        (site, at(hour), float(hour % 24 + site))
        for site in (0, 1)
        for hour in range(48)
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_building"),
        readings_train=[(*key, float(n)) for n, key in enumerate(keys)],
        readings_test=[(n, *key) for n, key in enumerate(keys)],
        buildings=[
            (building, building % 2, "Office", 100 * building) for building in range(6)
        ],
        weather_train=weather_rows,
        weather_test=weather_rows,
    )


# A 200-byte threshold allows broadcasting the buildings table but not the weather table.
@pytest.mark.parametrize("threshold", ["-1", "200"])
@pytest.mark.parametrize("name", ["combine_train", "combine_test"])
def test_wide_table_files_are_sorted_by_timestamp_and_site(
    spark, by_building_dir, tmp_path, set_conf, name, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    output_df = catalog.get_jobs()[name](spark, by_building_dir, str(tmp_path))
    assert_same_rows(output_df, run_reference_sql(name, by_building_dir))
    keys_per_file = [
        pq.read_table(path).select(SITE_HOUR_KEY)
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(keys.num_rows for keys in keys_per_file) == 6 * 48
    for keys in keys_per_file:
        assert keys.equals(
            keys.sort_by([("ts", "ascending"), ("site_id", "ascending")])
        )


def test_colocated_groups_are_not_coalesced_into_oversized_partitions(
    spark, set_conf, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 1000)
    set_conf("spark.sql.shuffle.partitions", str(4 * num_cores))
    df = spark.range(2000 * num_cores).select(floor(col("id") / 10).alias("site_id"))
    colocated_df = blocks.colocate_small_groups(df, ["site_id"])
    partitions_pdf = colocated_df.withColumn("task", spark_partition_id()).toPandas()
    assert partitions_pdf.groupby("site_id").task.nunique().max() == 1
    assert partitions_pdf.groupby("task").size().max() <= 1000
