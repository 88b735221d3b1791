"""Language identification that labels each span of a mixed-language text.

Candidate languages for a word are limited to those that use its script. Each candidate scores the
word by its character n-grams, and Viterbi decoding selects the best label sequence, with a penalty
for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_to_bucket,
    mix64,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)
from tillflow.llm.frames import salted_hash_bucket, sanitize_text
from tillflow.llm.scripts import SCRIPT_COUNT, Words, split_words
from tillflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    column_to_numpy,
    map_batches,
    slice_by_bytes,
    with_computed_columns,
)
from tillflow.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
# Each language adds 1 MB to the model, which is collected to the driver and broadcast.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_HASH_BUCKETS = 1 << 18
# All languages share one probability floor, so unseen n-grams aren't biased by training set size.
_UNIFORM_SMOOTHING_WEIGHT = 0.02
_MIN_SCRIPT_FRACTION = 0.02
_STEPS_PER_NAT = 16
_EXCLUDED_SCORE = -(1 << 24)
_SAMPLED_DOCUMENTS_PER_TASK = 1_000

_PREDICTION_SCHEMA = """
    lang_pred string, lang_score double,
    lang_spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Scripts and hashed n-gram log-probabilities per language, most frequent language first."""

    languages: tuple[str, ...]
    uses_script: np.ndarray
    log_probability: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return each word's per-language score relative to its best score, in quantized nats."""
        allowed = self.uses_script | ~self.uses_script.any(axis=0)
        script_ids = np.zeros(len(words.spellings.sizes), np.int64)
        script_ids[words.spelling] = words.script
        spelling_idx, buckets = _hash_ngrams(words.spellings)
        scores = np.full((len(self.languages), len(script_ids)), -np.inf)
        for lang_id in np.flatnonzero(allowed[:, np.unique(script_ids)].any(axis=1)):
            log_likelihood = np.bincount(
                spelling_idx,
                self.log_probability[lang_id].take(buckets),
                len(script_ids),
            )
            scores[lang_id] = np.where(
                allowed[lang_id, script_ids],
                log_likelihood / _MAX_NGRAM_LENGTH,
                -np.inf,
            )
        quantized = np.rint((scores - scores.max(axis=0)) * _STEPS_PER_NAT)
        return (
            np.maximum(quantized, _EXCLUDED_SCORE)
            .astype(np.int32)
            .take(words.spelling, axis=1)
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = 5_000,
) -> LanguageModel:
    """Fit per-language script and n-gram statistics on labelled rows.

    Languages with more than ``documents_per_language`` rows are downsampled to roughly that many
    by text hash. Texts are deduplicated so that repeated copies can't skew the model. Rows with no
    label or no letters are ignored, and empty input produces a model with no languages.
    """
    label = F.col(label_column).cast("string")
    training_df = labelled_df.select(
        label.alias("lang"), sanitize_text(text_column).alias("text")
    )
    training_df = training_df.filter("lang IS NOT NULL")
    doc_counts = (
        training_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    feature_counts = np.zeros(
        (len(doc_counts), SCRIPT_COUNT + _NUM_HASH_BUCKETS), np.float32
    )
    if doc_counts:
        lang_index = (
            F.array_position(F.lit([name for name, _ in doc_counts]), F.col("lang")) - 1
        )
        indexed_df = training_df.select(
            lang_index.cast("int").alias("language"), "text"
        )
        doc_count = F.get(F.lit([count for _, count in doc_counts]), "language")
        sample_df = indexed_df.filter(
            salted_hash_bucket("text", doc_count, "sample") < documents_per_language
        )
        sample_size = sum(min(count, documents_per_language) for _, count in doc_counts)
        num_partitions = -(-sample_size // _SAMPLED_DOCUMENTS_PER_TASK)
        partial_counts_df = map_batches(
            sample_df.distinct().coalesce(num_partitions),
            _count_scripts_and_ngrams,
            "language int, cell int, n double",
        )
        totals = (
            partial_counts_df.groupBy("language", "cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        feature_counts[
            column_to_numpy(totals, "language"), column_to_numpy(totals, "cell")
        ] = column_to_numpy(totals, "n")
    fitted_lang_ids = np.flatnonzero(feature_counts.any(axis=1))
    script_counts, ngram_counts = np.hsplit(
        feature_counts[fitted_lang_ids], [SCRIPT_COUNT]
    )
    ngram_freqs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(doc_counts[lang_id]["lang"] for lang_id in fitted_lang_ids),
        script_counts
        >= _MIN_SCRIPT_FRACTION * script_counts.sum(axis=1, keepdims=True),
        np.log(
            (1 - _UNIFORM_SMOOTHING_WEIGHT) * ngram_freqs
            + _UNIFORM_SMOOTHING_WEIGHT / _NUM_HASH_BUCKETS
        ),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    switch_penalty: float = 16.0,
) -> DataFrame:
    """Add language prediction columns in a single pass, without a shuffle.

    - ``lang_spans``: single-language spans, as end-exclusive code point offsets. A new span starts
      only where the score gain exceeds ``switch_penalty``, in nats.
    - ``lang_pred``: the language with the most letters. Ties are broken by training frequency.
    - ``lang_score``: that language's fraction of the letters times its probability for those words.

    Null texts and texts with no letters are labelled ``und`` with score 0, as is every text if the
    model has no languages. Letters in an unknown script don't count towards any language, so a text
    with only such letters gets the most frequent language with score 0. Texts are never truncated.
    All rows are preserved, including duplicates, and existing columns with these names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    quantized_penalty = round(switch_penalty * _STEPS_PER_NAT)
    return with_computed_columns(
        documents,
        sanitize_text(text_column),
        lambda texts: _predict_languages(
            broadcast_model.value, texts, quantized_penalty
        ),
        _PREDICTION_SCHEMA,
        SLICE_BYTES * 8 // max(16, len(model.languages)),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.3,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted``, and write it to ``label_column``.

    ``wanted`` defaults to all of the model's languages. Texts with no letters are dropped, as are
    those scoring below ``min_score`` (mostly in an unknown script, or with no dominant language).
    If the model has no languages, the input is returned unchanged. All other columns are preserved,
    regardless of their names.
    """
    if not model.languages:
        return documents
    wrapped_df = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    filtered_df = identify_languages(wrapped_df, model).filter(
        F.col("lang_pred").isin(list(model.languages if wanted is None else wanted))
        & (F.col("lang_score") >= min_score)
    )
    labelled_row = F.col("row").withField(label_column, F.col("lang_pred"))
    return filtered_df.select(labelled_row.alias("row")).select("row.*")


def _hash_ngrams(spellings: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hash buckets for each whole word and its boundary-padded n-grams."""
    padded_sizes = spellings.sizes + 2
    word_idx = np.repeat(np.arange(len(padded_sizes)), padded_sizes)
    positions = concat_ranges(0, padded_sizes)
    remaining = padded_sizes[word_idx] - positions
    is_letter = (positions > 0) & (remaining > 1)
    padded = np.zeros(len(word_idx) + _MAX_NGRAM_LENGTH, np.uint64)
    padded[: len(word_idx)][is_letter] = spellings.values
    ngram_hashes = mix64(padded[: len(word_idx)] + GOLDEN_GAMMA)
    word_hashes = np.add.reduceat(
        mix64(ngram_hashes + positions.astype(np.uint64)),
        sizes_to_offsets(padded_sizes)[:-1],
    )
    row_indices = [np.arange(len(padded_sizes)), word_idx[is_letter]]
    hashes = [word_hashes, ngram_hashes[is_letter]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes + padded[offset : offset + len(word_idx)]
        ) * GOLDEN_GAMMA
        row_indices.append(word_idx[remaining > offset])
        hashes.append(ngram_hashes[remaining > offset])
    return np.concatenate(row_indices), hash_to_bucket(
        np.concatenate(hashes), _NUM_HASH_BUCKETS
    )


def _count_scripts_and_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield sparse feature counts per language: letters per script, followed by n-gram buckets."""
    for batch in batches:
        for lang_id in np.unique(column_to_numpy(batch, "language")).tolist():
            texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
            counts = np.zeros(SCRIPT_COUNT + _NUM_HASH_BUCKETS)
            for chunk in slice_by_bytes(texts):
                words = split_words(texts[chunk])
                spelling_idx, buckets = _hash_ngrams(words.spellings)
                occurrences = np.bincount(words.spelling)[spelling_idx]
                counts[:SCRIPT_COUNT] += np.bincount(
                    words.script, words.length, SCRIPT_COUNT
                )
                counts[SCRIPT_COUNT:] += np.bincount(
                    buckets, occurrences, _NUM_HASH_BUCKETS
                )
            feature_idx = np.flatnonzero(counts)
            yield {
                "language": np.full(len(feature_idx), lang_id),
                "cell": feature_idx,
                "n": counts[feature_idx],
            }


def _predict_languages(model: LanguageModel, texts: pa.Array, penalty: int) -> Columns:
    words = split_words(texts)
    num_texts = len(texts)
    num_languages = len(model.languages)
    if not num_languages or not len(words.text):
        defaults = {"lang_pred": UNDETERMINED, "lang_score": 0.0, "lang_spans": []}
        return {name: [value] * num_texts for name, value in defaults.items()}
    scores = model.word_scores(words)
    labels = viterbi_decode(scores, is_run_start(words.text), penalty)

    first_word = np.flatnonzero(is_run_start(words.text, labels))
    last_word = np.append(first_word[1:], len(labels)) - 1
    text_idx = words.text[first_word]
    span_lang = labels[first_word]
    letter_counts = np.zeros((num_texts, num_languages))
    known_script_letters = words.length * model.uses_script.any(axis=0)[words.script]
    np.add.at(
        letter_counts,
        (text_idx, span_lang),
        np.add.reduceat(known_script_letters, first_word),
    )
    dominant_lang = letter_counts.argmax(axis=1)

    is_dominant = span_lang == dominant_lang[text_idx]
    text_scores = np.zeros((num_texts, num_languages))
    np.add.at(
        text_scores,
        text_idx[is_dominant],
        np.add.reduceat(scores, first_word, 1, np.int64).T[is_dominant],
    )
    likelihoods = np.exp(
        (text_scores - text_scores.max(axis=1, keepdims=True)) / _STEPS_PER_NAT
    )
    probability = likelihoods[np.arange(num_texts), dominant_lang] / likelihoods.sum(
        axis=1
    )
    total_letters = np.bincount(words.text, words.length, num_texts)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    bounds = words.start[first_word], words.start[last_word] + words.length[last_word]
    spans = pa.StructArray.from_arrays(
        [*bounds, lang_names.take(span_lang)], ["start", "end", "lang"]
    )
    return {
        "lang_pred": lang_names.take(
            np.where(total_letters > 0, dominant_lang, num_languages)
        ),
        "lang_score": letter_counts.max(axis=1)
        / np.maximum(total_letters, 1)
        * probability,
        "lang_spans": pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(num_texts + 1)), spans
        ),
    }
