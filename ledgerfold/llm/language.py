"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed character n-grams. Each SVM within a family is
trained on only two languages, so its weights concentrate on the few n-grams that distinguish
closely related languages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.frames import (
    filter_without_pushdown,
    first_rows,
    apply_text_udf,
    uniform,
    unwrap_row,
    wrap_row,
)
from ledgerfold.llm.memory import release_memory

UNDETERMINED = "und"
MAX_EXAMPLES = 6_000
MIN_SCORE = 0.4

_MAX_LANGUAGES = 200
_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 3
_SPACE = ord(" ")
_ERROR_COST, _EPOCHS = 10.0, 8
# Sigmoid scale that maps a margin to a confidence: 0.5 at margin 0 and 0.9997 at the SVM target of 1.
_SCORE_SCALE = 8.0


class NgramProfile(NamedTuple):
    """Sparse unit vector holding the square roots of a text's relative n-gram frequencies."""

    features: np.ndarray
    values: np.ndarray


def _build_ngram_profile(text: bytes) -> NgramProfile | None:
    """Return the n-gram profile of the full text, or None if it contains no letters.

    The text is lowercased, and each run of non-letter ASCII characters becomes a single space.
    """
    padded = f" {text.decode(errors='replace').lower()} "
    codes = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    if not is_letter.any():
        return None
    in_word = is_letter | (codes > 0x7F)
    codes = np.where(in_word, codes, _SPACE)[in_word | np.append(True, in_word[:-1])]

    ngram_features = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * np.uint32(0x9E3779B1)
        ngram_features.append(hashes >> (32 - _FEATURE_BITS))
    features, counts = np.unique(np.concatenate(ngram_features), return_counts=True)
    return NgramProfile(
        features.astype(np.int16), np.sqrt(counts / counts.sum()).astype(np.float32)
    )


def _fit_linear_svm(
    positives: Sequence[NgramProfile], negatives: Sequence[NgramProfile]
) -> np.ndarray:
    """Fit linear SVM weights using dual coordinate descent (Hsieh et al., 2008)."""
    examples = [(1, profile) for profile in positives] + [
        (-1, profile) for profile in negatives
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 1 / (2 * _ERROR_COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(examples)):
            label, (features, values) = examples[index]
            gradient = (
                label * float(weights.take(features) @ values)
                - 1
                + diagonal * duals[index]
            )
            step = max(-duals[index], -gradient / (1 + diagonal))
            if step:
                duals[index] += step
                weights[features] += step * label * values
    return weights


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """Classifier over ``size`` classes, with one pairwise SVM in each column of ``weights``."""

    size: int
    weights: np.ndarray

    @classmethod
    def fit(cls, classes: Sequence[Sequence[NgramProfile]]) -> _OneVsOneClassifier:
        svm_weights = [_fit_linear_svm(*pair) for pair in combinations(classes, 2)]
        return cls(
            len(classes), np.reshape(svm_weights, (-1, 1 << _FEATURE_BITS)).T.copy()
        )

    def winner(self, profile: NgramProfile) -> tuple[int, float]:
        """Return the top-voted class and its confidence, breaking ties by largest minimum margin."""
        margins = (
            profile.values @ self.weights.take(profile.features, axis=0)
        ).tolist()
        class_margins = [[math.inf] for _ in range(self.size)]
        for (positive, negative), margin in zip(
            combinations(range(self.size), 2), margins
        ):
            class_margins[positive].append(margin)
            class_margins[negative].append(-margin)
        rank_keys = [
            (sum(margin > 0 for margin in row), min(row)) for row in class_margins
        ]
        best_class = rank_keys.index(max(rank_keys))
        return (
            best_class,
            (1 + math.tanh(_SCORE_SCALE * min(class_margins[best_class]) / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: list[list[str]]
    between: _OneVsOneClassifier
    within: list[_OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str | None, str, float]:
        """Return the family (its languages joined by ``+``), language and score from 0 to 1."""
        profile = _build_ngram_profile(text)
        if profile is None or not self.families:
            return None, UNDETERMINED, 0.0
        family_index, family_score = self.between.winner(profile)
        lang_index, lang_score = self.within[family_index].winner(profile)
        langs = self.families[family_index]
        return "+".join(langs), langs[lang_index], family_score * lang_score


def _sample_training_profiles(
    docs: DataFrame, max_examples: int
) -> dict[str, list[NgramProfile]]:
    """Return profiles for up to ``max_examples`` distinct texts, sampled evenly across languages."""
    labelled_df = docs.filter("lang IS NOT NULL").filter(F.col("text").rlike(r"\p{L}"))
    counts = dict(
        labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not counts:
        return {}
    fractions = [max_examples / len(counts) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    # Sample by text so that a large group of duplicates counts once. Oversample so that other
    # texts can fill the quota left unused by duplicates or rare languages.
    candidates_df = labelled_df.select(
        "lang", "text", (uniform("text") / fraction).alias("draw")
    )
    profile = apply_text_udf(
        _build_ngram_profile, "struct<features: array<smallint>, values: array<float>>"
    )
    profiles_df = candidates_df.filter("draw < 1.25").select(
        "lang", "draw", profile.alias("profile")
    )
    deduplicated_df = profiles_df.dropDuplicates(["lang", "draw"])

    examples: dict[str, list[NgramProfile]] = {}
    for row in first_rows(deduplicated_df, ["draw", "lang"], max_examples):
        if row["profile"].is_valid:
            arrays = (
                row["profile"][field].values.to_numpy()
                for field in NgramProfile._fields
            )
            examples.setdefault(row["lang"].as_py(), []).append(NgramProfile(*arrays))
    return dict(sorted(examples.items()))


def _cluster_language_families(
    examples: Mapping[str, Sequence[NgramProfile]],
) -> list[list[str]]:
    """Cluster n languages into families of at most ``ceil(sqrt(n))`` languages.

    Languages are merged greedily, in descending cosine similarity of their mean profiles.
    """
    centroids = np.zeros((len(examples), 1 << _FEATURE_BITS), np.float32)
    for centroid, profiles in zip(centroids, examples.values()):
        for features, values in profiles:
            centroid[features] += values
        centroid /= np.linalg.norm(centroid)
    similarity = centroids @ centroids.T
    max_family_size = math.ceil(math.sqrt(len(examples)))
    family_by_lang = [frozenset([index]) for index in range(len(examples))]
    for i, j in sorted(
        combinations(range(len(examples)), 2), key=lambda pair: -similarity[pair]
    ):
        merged = family_by_lang[i] | family_by_lang[j]
        if len(merged) <= max_family_size:
            for member in merged:
                family_by_lang[member] = merged
    langs = list(examples)
    return sorted(
        [langs[member] for member in sorted(family)] for family in set(family_by_lang)
    )


def train_language_model(
    docs: DataFrame,
    families: Sequence[Sequence[str]] | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample of at most ``max_examples`` rows.

    ``families`` groups related languages, and each unlisted language forms its own family. If it is
    omitted, families are inferred from n-gram similarity. Rows with a null ``lang`` or no letters
    are ignored, and texts are deduplicated.
    """
    model = _fit_model(_sample_training_profiles(docs, max_examples), families)
    release_memory(docs.sparkSession)
    return model


def _fit_model(
    examples: Mapping[str, Sequence[NgramProfile]],
    families: Sequence[Sequence[str]] | None,
) -> LanguageModel:
    if families is None:
        groups = _cluster_language_families(examples)
    else:
        configured = [
            [lang for lang in family if lang in examples] for family in families
        ]
        singletons = [
            [lang]
            for lang in examples
            if not any(lang in family for family in configured)
        ]
        groups = [group for group in configured + singletons if group]
    family_profiles = [
        [profile for lang in group for profile in examples[lang]] for group in groups
    ]
    lang_classifiers = [
        _OneVsOneClassifier.fit([examples[lang] for lang in group]) for group in groups
    ]
    return LanguageModel(
        groups, _OneVsOneClassifier.fit(family_profiles), lang_classifiers
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(
        model.predict, "struct<family: string, lang_pred: string, score: double>"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and ``score``, replacing any columns with those names.

    Predictions depend only on the full ``text``. Null texts and texts with no letters get ``und``
    with a score of 0, as do all texts if the model has no languages. Ties go to the class listed
    first. Duplicate rows get the same prediction, and empty input returns no rows.
    """
    prediction_cols = {
        name: F.col("found")[name] for name in ("family", "lang_pred", "score")
    }
    return unwrap_row(wrap_row(docs, found=_predict_language(model)), **prediction_cols)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``.

    A null ``lang`` is filled with the predicted language.
    """
    is_confident = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    filtered_df = filter_without_pushdown(
        wrap_row(docs, found=_predict_language(model)), is_confident
    )
    return unwrap_row(filtered_df, lang=F.coalesce("row.lang", "found.lang_pred"))
