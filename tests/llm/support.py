"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from meterspark import catalog
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row digest node key keys count length score spans counts m host path rule verdict
held_out quality payload sha1 original symbols _salt _right_doc_id offset n_words""".split()
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a b",
    "😀 é\u00a0x\u2003y\x00z \x1c",
    "Σ ΟΔΟΣ İ ß\n\n",
]


def prose(seed, words=120):
    """Generate a text of random lowercase pseudo-words, determined by the seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


def mutate_words(text, positions, suffix="x"):
    """Append a suffix to the words at the given positions."""
    return " ".join(
        word + suffix * (i in positions) for i, word in enumerate(text.split(" "))
    )


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return _add_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))


def pages(spark, rows):
    """Create a DataFrame of (page_id, url, html) rows, with extra columns to expose name collisions."""
    return _add_conflicting_columns(
        frame(spark, rows, PAGES_SCHEMA).withColumn("text", lit(1))
    )


def stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(query_name, data_dir, table_name):
    """Run the named reference query in DuckDB against one table of a data directory."""
    connection = duckdb.connect()
    connection.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
    return connection.sql(catalog.build_duckdb_sql(query_name)).to_arrow_table()


def write_data_dir(folder, **tables):
    """Write DataFrames to a data directory as Parquet tables and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
