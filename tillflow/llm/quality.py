"""Semi-supervised document quality scoring using co-training.

One classifier uses only a document's text and the other only its metadata. They take turns
pseudo-labelling high-confidence documents as training data for each other. Both are calibrated on
held-out true labels, and a final logistic regression combines their scores.

Texts are read once. Spark scores all unlabelled documents in each round and all documents at the
end; only the bounded samples used to fit the regressions are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import (
    collect_bounded_sample,
    salted_hash_bucket,
    deduplicate_by_id,
    sanitize_text,
)
from tillflow.llm.tasks import Columns, column_to_numpy, map_texts, column_to_matrix
from tillflow.llm.text_features import FEATURE_COUNT, extract_text_features
from tillflow.sinks.parquet import materialize

_METADATA_BUCKETS = 256
_PSEUDO_LABEL_WEIGHT = 0.5
_CALIBRATION_ONE_IN = 3
# Minimum distance from the class prior, in log-odds, required to assign a pseudo-label.
_MIN_EVIDENCE = 1.0
_NEWTON_STEPS = 30


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    exchanges: int = 3,
    confidence: float = 0.9,
    max_labels: int = 20_000,
    max_pseudo_labels: int = 10_000,
) -> DataFrame:
    """Return each document's probability of being good (``quality_score``; ``kept`` if >= 0.5).

    ``text_score`` and ``metadata_score`` are the per-view probabilities. ``metadata`` columns are
    categorical, with null as its own category, so bin numeric values first. Fitting uses a sample
    of at most ``max_labels`` true labels. In each of the ``exchanges`` rounds, each view
    pseudo-labels a fresh sample of at most ``max_pseudo_labels`` documents whose probability for
    either class exceeds ``confidence``.

    Labels must be 0 or 1; other values and conflicting labels are ignored. With too few labels to
    separate the classes, all scores are equal (0.5 with no labels). Null text is treated as empty,
    and texts are not truncated. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input returns no rows.
    """
    buckets = [
        salted_hash_bucket(value, _METADATA_BUCKETS, f"field {n}")
        for n, value in enumerate(metadata)
    ]
    input_df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        F.array(*buckets).cast("array<int>").alias("metadata"),
    )
    schema_ddl = "id long, content array<float>, metadata array<int>"
    features_df = map_texts(
        deduplicate_by_id(input_df, "id", "text"), _extract_features, schema_ddl
    )
    valid_labels = _get_consistent_labels(labels, id_column, label_column)
    features_df = materialize(features_df.join(valid_labels, "id", "left"), "features")

    labelled = collect_bounded_sample(
        features_df.filter("label IS NOT NULL"), max_labels, "labels"
    )
    train, holdout = _split_train_calibration(labelled)
    n_pos, n_neg = (
        1 + np.count_nonzero(column_to_numpy(labelled, "label") == label)
        for label in (1, 0)
    )
    threshold = math.log(confidence / (1 - confidence))
    prior = math.log(n_pos / n_neg)
    uncertain_range = min(-threshold, prior - _MIN_EVIDENCE), max(
        threshold, prior + _MIN_EVIDENCE
    )

    def sample_pseudo_labels(model: _Classifier, iteration: int) -> pa.Table:
        scored_df = features_df.filter("label IS NULL").withColumn(
            "label", model.log_odds()
        )
        confident_df = scored_df.filter(~F.col("label").between(*uncertain_range))
        pseudo_labelled_df = confident_df.withColumn(
            "label", (F.col("label") > 0).cast("int")
        )
        return collect_bounded_sample(
            pseudo_labelled_df, max_pseudo_labels, f"exchange {iteration}"
        )

    def fit_view(view: type[_Classifier], pseudo_labelled: pa.Table) -> _Classifier:
        return view.fit(train, pseudo_labelled, holdout)

    text_model, metadata_model = (
        fit_view(view, train[:0]) for view in (_TextClassifier, _MetadataClassifier)
    )
    for iteration in range(exchanges):
        metadata_model = fit_view(
            _MetadataClassifier, sample_pseudo_labels(text_model, iteration)
        )
        text_model = fit_view(
            _TextClassifier, sample_pseudo_labels(metadata_model, iteration)
        )

    logits = np.column_stack(
        [model.log_odds_of(holdout) for model in (text_model, metadata_model)]
    )
    (text_weight, metadata_weight), intercept = _calibrate(
        logits, column_to_numpy(holdout, "label")
    )
    logits_df = features_df.select(
        "id", text_model.log_odds(), metadata_model.log_odds()
    ).toDF("id", "a", "b")
    combined = (
        F.col("a") * float(text_weight)
        + F.col("b") * float(metadata_weight)
        + intercept
    )
    return logits_df.select(
        F.col("id").alias(id_column),
        _sigmoid(combined).alias("quality_score"),
        (combined >= 0).alias("kept"),
        _sigmoid(F.col("a")).alias("text_score"),
        _sigmoid(F.col("b")).alias("metadata_score"),
    )


@dataclass(frozen=True)
class _Classifier:
    """A calibrated linear model of the log-odds that a document is good, using one feature view."""

    weights: np.ndarray
    offset: float

    @staticmethod
    def features(rows: pa.Table) -> np.ndarray:
        raise NotImplementedError

    def terms(self) -> Column:
        raise NotImplementedError

    @classmethod
    def fit(
        cls, train: pa.Table, pseudo_labelled: pa.Table, holdout: pa.Table
    ) -> _Classifier:
        rows = pa.concat_tables([train, pseudo_labelled], promote_options="default")
        sample_weight = np.repeat(
            [1, _PSEUDO_LABEL_WEIGHT], [len(train), len(pseudo_labelled)]
        )
        raw = cls(
            *_fit_logistic_regression(
                cls.features(rows),
                column_to_numpy(rows, "label"),
                sample_weight,
                penalty=1.0,
            )
        )
        (slope,), intercept = _calibrate(
            raw.log_odds_of(holdout)[:, None], column_to_numpy(holdout, "label")
        )
        return cls(slope * raw.weights, float(slope * raw.offset + intercept))

    def log_odds_of(self, rows: pa.Table) -> np.ndarray:
        return self.features(rows) @ self.weights + self.offset

    def log_odds(self) -> Column:
        return F.aggregate(
            self.terms(), F.lit(self.offset), lambda total, term: total + term
        )


class _TextClassifier(_Classifier):
    @staticmethod
    def features(rows: pa.Table) -> np.ndarray:
        return column_to_matrix(rows, "content", FEATURE_COUNT)

    def terms(self) -> Column:
        return F.zip_with(
            "content", F.lit(self.weights), lambda value, weight: value * weight
        )


class _MetadataClassifier(_Classifier):
    @staticmethod
    def features(rows: pa.Table) -> np.ndarray:
        buckets = rows["metadata"].combine_chunks()
        counts = np.zeros((len(rows), _METADATA_BUCKETS), np.uint8)
        np.add.at(
            counts,
            (buckets.value_parent_indices().to_numpy(), buckets.flatten().to_numpy()),
            1,
        )
        return counts

    def terms(self) -> Column:
        return F.transform(
            "metadata", lambda bucket: F.get(F.lit(self.weights), bucket)
        )


def _extract_features(rows: pa.RecordBatch) -> Iterator[Columns]:
    content = list(extract_text_features(rows["text"]))
    yield {"id": rows["id"], "content": content, "metadata": rows["metadata"]}


def _get_consistent_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    label = F.col(label_column).cast("double")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(
        F.col(id_column).cast("long").alias("id")
    )
    consistent_df = labels_by_id.agg(F.avg(label).alias("label")).filter(
        "label IN (0, 1)"
    )
    return consistent_df.withColumn("label", F.col("label").cast("int"))


def _split_train_calibration(labelled: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split rows into training and calibration sets, stratified by label."""
    sorted_rows = labelled.sort_by("label")
    is_holdout = np.arange(len(sorted_rows)) % _CALIBRATION_ONE_IN == 1
    return sorted_rows.filter(~is_holdout), sorted_rows.filter(is_holdout)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit Platt scaling, smoothing the targets to avoid overconfidence on separable data."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    return _fit_logistic_regression(logits, targets, np.ones(len(labels)), penalty=0.01)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on standardised features; return weights and intercept."""
    if not len(targets):
        return np.zeros(features.shape[1]), 0.0
    non_constant = np.ptp(features, axis=0) > 1e-9
    selected = features[:, non_constant].astype(np.float64)
    mean = selected.mean(axis=0)
    std = selected.std(axis=0)
    design = np.column_stack([(selected - mean) / std, np.ones(len(selected))])
    ridge = np.append(np.full(len(mean), penalty), 1e-3)

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            sample_weight @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ np.square(params) / 2
        )

    coef = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coef / 2)) / 2
        gradient = design.T @ (sample_weight * (probs - targets)) + ridge * coef
        scaled = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if step @ gradient < 1e-8:
            break
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
    weights = np.zeros(len(non_constant))
    weights[non_constant] = coef[:-1] / std
    return weights, float(coef[-1] - weights[non_constant] @ mean)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
