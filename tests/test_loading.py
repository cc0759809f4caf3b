"""Test CSV ingestion and the pipeline stages from raw files to features."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from meterspark import schemas
from meterspark.plans.datasets.combining import build_wide_table
from meterspark.plans.ingest import loading, preparation
from tests.odd_tables import RAW_CSV_FILES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    count_records_read,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write the edge-case CSVs, some with a BOM and CRLF endings, and return a directory glob."""
    root = tmp_path_factory.mktemp("deliveries")
    for (folder, file_name), lines in RAW_CSV_FILES.items():
        (root / folder).mkdir(exist_ok=True)
        encoding, line_ending = (
            ("utf-8-sig", "\r\n") if folder == "north" else ("utf-8", "\n")
        )
        (root / folder / file_name).write_bytes(
            line_ending.join(lines).encode(encoding)
        )
    return f"{root}/*"


@pytest.mark.parametrize("split", schemas.SPLITS)
@pytest.mark.parametrize(
    ("kind", "load"),
    [("readings", loading.load_reading_files), ("weather", loading.load_weather_files)],
)
def test_loaded_and_rejected_rows_match_reference_sql(
    spark, deliveries, odd_dir, tmp_path, kind, load, split
):
    expected = run_reference_sql(f"load_{kind}", odd_dir).filter(
        pc.field("split") == split
    )
    assert_same_rows(
        load(spark, deliveries, split, str(tmp_path)), expected.drop("split")
    )

    table_name = f"{kind}_{split}"
    expected_rejects = run_reference_sql("rejected_lines", odd_dir).filter(
        pc.field("table_name") == table_name
    )
    assert_same_rows(
        pq.read_table(tmp_path / "rejected" / table_name),
        expected_rejects.drop("table_name"),
    )


def test_loaded_buildings_match_reference_sql(spark, deliveries, odd_dir, tmp_path):
    loaded_df = loading.load_building_files(spark, deliveries, str(tmp_path))
    assert_same_rows(loaded_df, run_reference_sql("load_buildings", odd_dir))
    primary_uses = {row.primary_use for row in loaded_df.collect()}
    assert primary_uses == {'Hall "B", events', " Offices ", "back\\slash", "é", None}


def test_header_applies_to_all_input_splits_of_large_file(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "4k")
    lines = ["meter_reading,building_id", *[f"{n}.5,{n}" for n in range(3000)]]
    (tmp_path / "train.csv").write_text("\n".join(lines))
    loaded_df = loading.load_reading_files(
        spark, str(tmp_path), "train", str(tmp_path / "out")
    )
    assert len(loaded_df.inputFiles()) > 5
    assert collect_sorted_tuples(loaded_df.select("building_id", "meter_reading")) == [
        (n, n + 0.5) for n in range(3000)
    ]


def test_valid_and_rejected_rows_are_loaded_in_single_scan(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "\n".join(["building_id", "junk", *map(str, range(20_000))])
    )
    args = spark, str(tmp_path), "train", str(tmp_path / "out")
    assert count_records_read(spark, lambda: loading.load_reading_files(*args)) < 20_050
    assert pq.read_table(tmp_path / "out/rejected/readings_train")[
        "line"
    ].to_pylist() == ["junk"]


def test_falls_back_to_scan_when_tasks_cannot_fetch_header(spark, tmp_path):
    # The header is deliberately corrupt: its first column name is not valid UTF-8.
    (tmp_path / "test.csv").write_bytes(b"\xff,building_id\n1,2\n3,4")
    loaded_df = loading.load_reading_files(spark, str(tmp_path), "test", None)
    assert collect_sorted_tuples(loaded_df.select("building_id")) == [(2,), (4,)]


@pytest.mark.parametrize(
    "load", [loading.load_reading_files, loading.load_weather_files]
)
def test_unknown_split_raises(spark, deliveries, tmp_path, load):
    with pytest.raises(ValueError, match="validation"):
        load(spark, deliveries, "validation", str(tmp_path))


def test_missing_source_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="building_metadata.csv"):
        loading.load_building_files(spark, str(tmp_path), str(tmp_path / "out"))


def test_same_named_directories_are_read_once_with_their_own_headers(spark, tmp_path):
    for parent, content in (
        ("a", "building_id,row_id\n1,2"),
        ("b[1]", "row_id,building_id\n3,4"),
    ):
        (tmp_path / parent / "daily").mkdir(parents=True)
        (tmp_path / parent / "daily" / "test.csv").write_text(content)
    source_paths = [f"{tmp_path}/*/daily", f"{tmp_path}/a/daily", f"{tmp_path}/a"]
    loaded_df = loading.load_reading_files(
        spark, source_paths, "test", str(tmp_path / "out")
    )
    assert [row[:3] for row in collect_sorted_tuples(loaded_df)] == [
        ("daily", 2, 1),
        ("daily", 3, 4),
    ]


def load_tables_with_sql(data_dir, output_dir):
    """Load the raw CSV lines into typed tables with the reference SQL and return the directory."""
    connection = connect_duckdb(write_tables(output_dir))
    for name in ("delivered_fields", "load_buildings", "load_weather"):
        connection.register(name, run_reference_sql(name, data_dir))
    readings_sql = """(
        SELECT file_name, as_integer['row_id'] AS row_id, as_integer['building_id'] AS building_id,
               try_cast(as_integer['meter'] AS INTEGER) AS meter, as_time['timestamp'] AS ts,
               as_number['meter_reading'] AS meter_reading
        FROM delivered_fields WHERE building_id IS NOT NULL
    )"""
    sources = {
        "buildings": "(SELECT max(COLUMNS(*)) FROM load_buildings GROUP BY building_id)",
        **{f"weather_{s}": f"load_weather WHERE split = '{s}'" for s in schemas.SPLITS},
        **{
            f"readings_{s}": f"{readings_sql} WHERE file_name = '{s}.csv'"
            for s in schemas.SPLITS
        },
    }
    for name, source in sources.items():
        relation = connection.sql(
            f"SELECT {', '.join(schemas.TABLE_SCHEMAS[name].names)} FROM {source}"
        )
        pq.write_table(relation.to_arrow_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_imported_tables_match_reference_sql(spark, deliveries, odd_dir, tmp_path):
    tables = loading.import_tables(spark, deliveries, str(tmp_path / "imported"))
    expected_dir = Path(load_tables_with_sql(odd_dir, tmp_path / "expected"))
    for name in loading.SOURCE_FILES:
        assert_same_rows(
            tables.read(name), pq.read_table(expected_dir / f"{name}.parquet")
        )


def test_builds_wide_table_directly_from_csv_files(
    spark, deliveries, odd_dir, tmp_path
):
    wide_df = build_wide_table(*loading.read_split(spark, deliveries, "train")).drop(
        "row_id"
    )
    assert_same_rows(
        wide_df,
        run_reference_sql("combine_train", load_tables_with_sql(odd_dir, tmp_path)),
    )


def test_prepare_features_resumes_without_rerunning_completed_stages(
    spark, deliveries, odd_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(preparation, "clock_offsets", lambda _: 1 / 0)
        preparation.prepare_features(spark, deliveries, str(output_dir))
    mtimes_after_failure = get_file_mtimes(output_dir)
    assert (output_dir / "hourly_weather_train").exists()
    assert not (output_dir / "site_offsets").exists()

    features = preparation.prepare_features(spark, deliveries, str(output_dir))
    mtimes_after_resume = get_file_mtimes(output_dir)
    assert mtimes_after_failure.items() < mtimes_after_resume.items()
    expected_dir = load_tables_with_sql(odd_dir, tmp_path / "expected")
    for split in schemas.SPLITS:
        assert_same_rows(
            features[split], run_reference_sql(f"{split}_features", expected_dir)
        )

    preparation.prepare_features(spark, deliveries, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_after_resume


def test_read_split_supports_narrow_integer_types(spark, deliveries):
    readings_df, _, _ = loading.read_split(
        spark, deliveries, "train", narrow_integers=True
    )
    dtypes = dict(readings_df.dtypes)
    assert (dtypes["building_id"], dtypes["meter_reading"]) == ("smallint", "double")
