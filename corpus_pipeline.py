"""Turn raw documents into token ids packed into training sequences.

Each stage takes a Spark session, the documents returned by the previous stage, and the data
directory. All stages except the last preserve the input schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterspark.llm.decontamination import drop_contaminated
from meterspark.llm.near_duplicates import drop_near_duplicates
from meterspark.llm.packing import pack_pieces
from meterspark.llm.pii import redact
from meterspark.llm.quality_rules import filter_documents
from meterspark.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    table_path,
    build_token_pieces,
)
from meterspark.session import build_session
from meterspark.sources.storage import Location


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or non-prose documents, including all null and empty ones."""
    return filter_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences. Empty text yields one EOS token."""
    packed_df = pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result for the next stage.

    If ``output`` is set, the checkpoints are kept there and an interrupted run resumes from them,
    provided the input files are unchanged.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    output_dir = Location.output(spark, output, input_paths)
    docs = read_table(spark, sf_dir, "documents")
    with Location.scratch_scope():
        intermediate_dir = output_dir if output else Location.scratch(spark)
        for name, stage in STAGES:
            target_dir = output_dir if stage is packing else intermediate_dir
            docs = (target_dir / name).stage(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="folder to store the stages in")
    arguments = parser.parse_args()
    spark = build_session()
    run(spark, arguments.data, arguments.output)
    for name, _ in STAGES:
        row_count = (Location(spark, arguments.output) / name).read_table().count()
        print(f"{name:18}{row_count:>15,} rows")


if __name__ == "__main__":
    main()
