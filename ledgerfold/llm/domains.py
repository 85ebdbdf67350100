"""Classifier that predicts a probability distribution over domains for each document.

The model is a softmax regression on the most discriminative word and punctuation features. Domains
are defined by the training labels and can be topics, quality tiers or document sources.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.frames import (
    first_rows,
    apply_text_udf,
    checkpoint_and_release_shuffles,
)
from ledgerfold.llm.memory import release_memory

MAX_EXAMPLES = 10_000

_FEATURES, _KEPT_FEATURES = 1 << 20, 128
_FEATURE_BATCH_SIZE = 1 << 14
_RIDGE, _STEPS = 0.3, 500

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)).lower()
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION else ord(" ") for byte in range(256)
)


def _extract_features(text: bytes) -> np.ndarray:
    """Return hashed features for distinct words, punctuation, length and lexical diversity."""
    words = text.translate(_WORDS_ONLY_TABLE).split()
    terms = set(words)
    bucketed_stats = (
        b"length %d" % len(words).bit_length(),
        b"variety %d" % (10 * len(terms) // (len(words) + 1)),
    )
    terms.update(text.translate(_PUNCTUATION_ONLY_TABLE).split(), bucketed_stats)
    hashes = np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms))
    return (hashes % _FEATURES).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _vectorize_features(features: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Multi-hot encode ``features`` over the sorted ``kept`` features and append a bias term."""
    indices = np.searchsorted(kept, features)
    vector = np.zeros(len(kept) + 1)
    vector[indices[np.append(kept, -1)[indices] == features]] = 1
    vector[-1] = 1
    return vector


def _select_chi2_features(
    examples: Sequence[np.ndarray], class_ids: np.ndarray
) -> np.ndarray:
    """Select the features most associated with the class label, ranked by chi-squared score.

    The score threshold grows with the number of features tested, to allow for multiple comparisons.
    """
    observed = np.zeros((class_ids.max() + 1, _FEATURES), np.float32)
    for features, class_id in zip(examples, class_ids):
        observed[class_id, features] += 1
    class_priors = np.bincount(class_ids) / len(class_ids)
    chi2_scores = np.empty(_FEATURES)
    for start in range(0, _FEATURES, _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        expected = np.outer(class_priors, observed[:, batch].sum(axis=0))
        chi2_scores[batch] = (
            (observed[:, batch] - expected) ** 2 / (expected + 1)
        ).sum(axis=0)
    significant = np.flatnonzero(chi2_scores > np.log1p(np.count_nonzero(chi2_scores)))
    top_indices = np.argsort(-chi2_scores[significant], kind="stable")[:_KEPT_FEATURES]
    return np.sort(significant[top_indices]).astype(np.int32)


def _fit_softmax(inputs: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Fit L2-regularized softmax weights iteratively, using Bohning's fixed Hessian bound."""
    targets = np.eye(class_ids.max() + 1)[class_ids]
    inv_hessian = np.linalg.inv(
        inputs.T @ inputs / 2 + _RIDGE * np.eye(inputs.shape[1])
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    for _ in range(_STEPS):
        weights -= inv_hessian @ (
            inputs.T @ (_softmax(inputs @ weights) - targets) + _RIDGE * weights
        )
    return weights


@dataclass(frozen=True)
class DomainModel:
    """Trained domain classifier.

    ``domains`` lists the labels in posterior order, ``kept`` holds the selected feature hashes,
    and ``weights`` has one row per selected feature plus one for the bias.
    """

    domains: list[str]
    kept: np.ndarray
    weights: np.ndarray

    def posterior(self, text: Column | str = "text") -> Column:
        """Predict each domain's probability from the full text, treating null as empty."""
        return apply_text_udf(self._posterior, "array<double>", text)

    def _posterior(self, text: bytes) -> np.ndarray:
        return _softmax(
            _vectorize_features(_extract_features(text), self.kept) @ self.weights
        )


def train_domain_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Train a classifier on ``(doc_id, domain)`` labels, using at most ``max_examples`` rows.

    Sampling is uniform to preserve the class priors. Labels with a null field or no matching
    document are ignored. Labels and documents are deduplicated, but conflicting labels are all
    kept. If there are no training examples, the model has no domains.
    """
    valid_labels = (
        labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    sample_key = F.xxhash64("doc_id")
    sampled_labels = checkpoint_and_release_shuffles(
        valid_labels.orderBy(sample_key, "domain").limit(max_examples)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = labeled_docs.select(
        "doc_id",
        "domain",
        sample_key.alias("draw"),
        F.xxhash64("text").alias("text_hash"),
        apply_text_udf(_extract_features, "array<int>").alias("features"),
    )
    deduped_df = features_df.dropDuplicates(["doc_id", "domain", "text_hash"])
    model = _fit_model(
        first_rows(deduped_df, ["draw", "domain", "text_hash"], max_examples)
    )
    release_memory(docs.sparkSession)
    return model


def _fit_model(sample: Sequence[Mapping[str, pa.Scalar]]) -> DomainModel:
    if not sample:
        return DomainModel([], np.zeros(0, np.int32), np.zeros((1, 0)))

    labels = np.array([row["domain"].as_py() for row in sample], object)
    domains, class_ids = np.unique(labels, return_inverse=True)
    examples = [row["features"].values.to_numpy() for row in sample]
    selected_features = _select_chi2_features(examples, class_ids)
    vectors = (
        _vectorize_features(features, selected_features) for features in examples
    )
    inputs = np.fromiter(
        vectors, (np.float64, (len(selected_features) + 1,)), len(examples)
    )
    return DomainModel(
        list(domains), selected_features, _fit_softmax(inputs, class_ids)
    )
