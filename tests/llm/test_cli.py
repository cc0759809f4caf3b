"""Tests for listing and running text jobs from the CLI. All pages are synthetic."""

import pytest

from meterspark.llm import cli
from tests.llm.support import write_data_dir, pages
from tests.support import get_file_mtimes, collect_sorted_tuples


def test_list_prints_job_names_and_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert lines == [[job.__name__, job.__doc__] for job in cli.JOBS]


def test_run_reuses_output_only_if_input_files_are_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    pages_df = pages(spark, [(1, "http://a/", "x"), (2, "http://b/", "x")])
    output_dir = tmp_path / "out"
    input_dir = write_data_dir(tmp_path, pages=pages_df)
    argv = ["run", "archived_pages", "--data", input_dir, "--output", str(output_dir)]
    cli.main(argv)
    output_df = spark.read.parquet(str(output_dir / "archived_pages"))
    assert collect_sorted_tuples(output_df.select("page_id", "refers_to")) == [
        (1, 2),
        (2, None),
    ]
    assert list((output_dir / "archives").glob("*.warc.gz"))

    original_mtimes = get_file_mtimes(output_dir)
    cli.main(argv)
    assert get_file_mtimes(output_dir) == original_mtimes
    pages_df.write.mode("append").parquet(f"{input_dir}/pages.parquet")
    with pytest.raises(FileExistsError):
        cli.main(argv)
