"""Test that each pipeline stage passes its output to the next. All documents are synthetic."""

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    mutate_words,
    prose,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    frame,
    power_cut,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_stages_filter_expected_documents_and_interrupted_run_resumes(spark, tmp_path):
    item_text = prose("item", 30)
    long_text = prose("long", 20_000)
    texts = [
        prose(0),
        prose(0),
        mutate_words(prose(0), {9}),
        f"{prose(3)} {item_text}",
        f"{prose(4)} a@b.org",
    ]
    rows = [
        *enumerate([*texts, long_text, prose(6).upper(), *EDGE_CASE_TEXTS]),
        (5, long_text),
        (None, prose(7)),
    ]
    docs_df = documents(spark, rows)
    output_dir = tmp_path / "output"
    data_dir = write_data_dir(
        tmp_path,
        documents=docs_df,
        benchmark=frame(spark, [(1, item_text)], ITEMS_SCHEMA),
    )
    with power_cut(before="decontamination"):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    mtimes_before_resume = get_file_mtimes(output_dir)
    packed_df = corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert mtimes_before_resume.items() < get_file_mtimes(output_dir).items()

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [
        [doc_id for doc_id, in collect_sorted_tuples(df.select("doc_id"))]
        for df in stage_dfs
    ] == [
        [0, 1, 2, 3, 4, 5, 5, None],
        [0, 3, 4, 5, None],
        [0, 4, 5, None],
        [0, 4, 5, None],
    ]
    assert stage_dfs[-1].filter("doc_id = 4").first().text == f"{prose(4)} [EMAIL]"
    expected_df = corpus_pipeline.packing(spark, stage_dfs[-1], data_dir)
    assert_same_rows(
        *[df.drop("sequence_id", "offset") for df in (packed_df, expected_df)]
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        documents=documents(spark, []),
        benchmark=frame(spark, [], ITEMS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
