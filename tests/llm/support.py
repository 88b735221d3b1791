"""Helpers for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillflow.plans.cross_checks import load_cross_check_sql

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"id row key size count node root score rank vector block label chunk digest content".split(),
    *"length offset start kept keep_id component_id streamed is_first capture rule".split(),
    "odd.name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\0",
    "1234 !?",
    "  ",
    "é \U0001f375 İß",
]


def table(spark, schema, rows):
    """Create a DataFrame with three partitions from ``rows``."""
    columns = list(zip(*rows)) or [[]] * len(schema)
    return spark.createDataFrame(pa.table(columns, schema)).repartition(3)


def create_documents_df(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts using the index as the ID."""
    rows = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return table(spark, pa.schema({"doc_id": pa.int64(), "text": pa.string()}), rows)


def with_clashing_columns(rows):
    return rows.withColumns(
        {name: F.create_map(F.lit(1), F.lit(name)) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_table_as_dict(tables_dir, name, key_col, value_col):
    arrow_table = pq.read_table(
        Path(tables_dir, f"{name}.parquet"), columns=[key_col, value_col]
    )
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def read_document_texts(tables_dir):
    return read_table_as_dict(tables_dir, "documents", "doc_id", "text")


def query_corpus_rows(tables_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "pages"):
            conn.read_parquet(str(Path(tables_dir, f"{name}.parquet"))).to_view(name)
        return conn.execute(load_cross_check_sql(query)).fetchall()


def generate_words(count, seed, vocabulary=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count, seed, vocabulary=5_000):
    return " ".join(generate_words(count, seed, vocabulary))
