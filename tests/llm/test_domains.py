"""Tests for chi-squared feature selection in the domain classifier."""

import tracemalloc

import numpy as np
import pytest

from ledgerfold.llm.domains import _select_chi2_features

pytestmark = pytest.mark.usefixtures("alone")


def test_selects_discriminative_features_with_bounded_memory():
    labels = np.arange(300) % 3
    class_features = [5, 16_384, 1_048_575]
    examples = [
        np.array([class_features[label], 77, 1_000 + index])
        for index, label in enumerate(labels)
    ]

    tracemalloc.start()
    selected_features = _select_chi2_features(examples, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert selected_features.tolist() == class_features
    assert peak_bytes < 32 << 20
