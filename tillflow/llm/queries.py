"""Queries that run the operators on a directory of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.bpe import BpeTokenizer, encode_and_decode
from tillflow.llm.cross_entropy import cross_entropy_difference
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.frames import broadcast_ids_if_small
from tillflow.llm.jaccard import find_jaccard_clusters
from tillflow.llm.language import fit_language_model, identify_languages
from tillflow.llm.neighbours import nearest_neighbours
from tillflow.llm.packing import plan_sequences
from tillflow.llm.pii import detect_pii
from tillflow.llm.quality import score_quality
from tillflow.llm.vocabularies import TextTokenizer
from tillflow.sources.parquet import repartition_single_file

SEQUENCE_TOKENS = 4096
MAX_PADDING = SEQUENCE_TOKENS // 100
END_OF_DOCUMENT = 2
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_BASE_PII_KINDS = ["email", "ip", "card", "phone"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{tables_dir}/documents.parquet"
    return repartition_single_file(spark.read.parquet(path), path, "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding held-out documents from training."""
    documents = read_documents(spark, tables_dir)
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        _format_spans(F.col("lang_spans"), "lang").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_documents(spark, tables_dir)
    return find_jaccard_clusters(documents, words_per_shingle=3, threshold=0.9)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to its canonical copy, ignoring differences in whitespace."""
    groups = find_exact_duplicates(read_documents(spark, tables_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    tokenizer = TextTokenizer.load(
        documents.sparkSession, WORD_VOCABULARY, by_word=True
    )
    return plan_sequences(
        documents,
        tokenizer,
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
        most_slack=MAX_PADDING,
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences with little padding."""
    return packing_manifest(read_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer.load(spark, BYTE_VOCABULARY)
    return encode_and_decode(read_documents(spark, tables_dir), tokenizer).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four base kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    return detect_pii(read_documents(spark, tables_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*_BASE_PII_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("pii_spans"), "kind").alias("spans"),
        F.array_max("pii_spans.score").alias("highest_score"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality from its text and its source, language and size."""
    size_bucket = F.floor(2 * F.log2("n_chars"))
    scores = score_quality(
        read_documents(spark, tables_dir),
        read_table(spark, tables_dir, "labels").filter(~is_held_out()),
        metadata=["source", "lang", size_bucket],
    )
    return scores.withColumn("held_out", is_held_out())


def likeness_to_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference against those labelled good and not toxic."""
    labels = read_table(spark, tables_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    good_ids = broadcast_ids_if_small(
        labels.select(F.col("doc_id").alias("good_id")).distinct()
    )
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    joined_df = documents.join(good_ids, F.col("doc_id") == F.col("good_id"), "left")
    return cross_entropy_difference(joined_df, F.isnotnull("good_id"))


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
