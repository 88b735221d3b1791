"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra ones. Empty input produces empty
output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import build_session
from tillflow.llm.exact_dedup import drop_exact_duplicates
from tillflow.llm.jaccard import drop_near_duplicates
from tillflow.llm.language import fit_language_model, filter_by_language
from tillflow.llm.pii import redact_pii
from tillflow.llm.queries import packing_manifest, read_documents
from tillflow.sinks.parquet import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on labelled rows, set ``lang`` to its prediction, and drop unknown languages.

    Null texts and texts without letters are dropped. If no row has a label, there is no training
    data and all rows are kept. Duplicate rows are preserved.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest ``doc_id``.

    Null text is treated as empty. Rows with a null ID are dropped, and one row is kept per ID.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each connected component of near-duplicate documents.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Null texts and texts
    without words are all kept. Rows with a null ID are dropped, and one row is kept per ID.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    No rows are dropped, and rows with null text keep their original ``n_chars``.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return redact_pii(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence.

    Null or empty text produces a single one-token chunk. Rows with a null ID are dropped, and one
    row is packed per ID. Extra columns are ignored.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces and their places")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
