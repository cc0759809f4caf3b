"""Jobs that apply the text operators to the tables in a data directory."""

import os
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from meterspark.llm import pii, warc
from meterspark.llm.decontamination import find_contamination
from meterspark.llm.expressions import in_fold
from meterspark.llm.html_extraction import extract_articles
from meterspark.llm.language_model import score_documents
from meterspark.llm.near_duplicates import find_duplicate_clusters
from meterspark.llm.packing import pack_pieces
from meterspark.llm.pii_labelers import BASE_PATTERNS
from meterspark.llm.quality_classifier import QuadraticDiscriminant, extract_features
from meterspark.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    run_rule_ablation,
    compute_quality_metrics,
)
from meterspark.llm.tokenizing import tokenize
from meterspark.llm.url_filter import RULE_SCHEMA, classify_urls
from meterspark.sources.storage import Location, materialize, materialize_result
from meterspark.sources.summaries import create_summary_df

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page's URL according to the longest matching rule."""
    rules_df = create_summary_df(spark, rules, StructType.fromDDL(RULE_SCHEMA))
    return classify_urls(read_table(spark, data_dir, "pages"), rules_df)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as possible, reporting token id checksums."""
    return pack_pieces(
        build_token_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of token ``ids``, each with a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist each document's quality metrics and rule failures, then apply the policies."""
    metrics_location = (
        Location.output(spark, output, [table_path(data_dir, "documents")])
        / "quality_ledger"
    )
    metrics_df = metrics_location.stage(
        lambda: compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics_df.select(
        *leading_cols,
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        PROSE_POLICY.keeps(col("failures")).alias("kept"),
        lit(PROSE_POLICY.version).alias("policy_version"),
        *metrics_df.drop(*leading_cols).columns,
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents and words recovered by disabling each rule of each policy."""
    return run_rule_ablation(
        compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing navigation, ads, comments and markup."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the spans of each base kind."""
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return pii.find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the documents."""

    def fit_and_score() -> DataFrame:
        features = materialize(
            extract_features(read_table(spark, data_dir, "documents"))
        )
        held_out = in_fold(1, 3)
        train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
        score = QuadraticDiscriminant.fit(features, train_labels).score()
        return features.select(
            "doc_id", held_out.alias("held_out"), score.alias("score")
        )

    scores = materialize_result(spark, fit_and_score)
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a language model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(0, 10)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back their metadata."""
    archive_dir = (
        Location.output(spark, output, [table_path(data_dir, "pages")]) / "archives"
    )
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir.path, with_content=False)
