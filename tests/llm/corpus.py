"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import create_df

DOCUMENTS = "doc_id bigint, text string"


def generate_text(seed, n_words, n_distinct=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


LONG_TEXT = generate_text("long", 400_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "one",
    "Ünï çödé 😀 漢字\x00\xa0end",
    LONG_TEXT,
]


def make_documents(spark, texts, extra_columns=()):
    """Create documents with ids from 0, plus dummy columns for testing name collisions."""
    docs_df = create_df(spark, DOCUMENTS, list(enumerate(texts)))
    return docs_df.withColumns({name: F.lit("clash") for name in extra_columns})


def collect_by_id(df, *columns):
    """Collect rows sorted by the first (id) column, as tuples, or scalars for a single column."""
    table = df.select(df.columns[0], *columns).toArrow().sort_by(df.columns[0])
    records = zip(*(table[name].to_pylist() for name in columns), strict=True)
    return [row if len(columns) > 1 else row[0] for row in records]


def write_tables(folder, **tables):
    """Write each table, given as a mapping of column names to values, to a Parquet file."""
    for name, columns in tables.items():
        numeric_columns = [
            column for column in columns if column.endswith(("_id", "toxic", "n_chars"))
        ]
        schema = pa.schema(
            {c: pa.int64() if c in numeric_columns else pa.string() for c in columns}
        )
        pq.write_table(pa.table(columns, schema), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()
