"""Test limits on peak Python memory usage and on the size of data collected to the driver."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.models import tastes
from ledgerfold.operators import risk

pytestmark = pytest.mark.usefixtures("alone")


def test_full_batch_correlation_peak_memory_is_below_half_input_size():
    series = np.random.default_rng(0).standard_normal((2, 10_000, 250))
    offsets = np.arange(10_001, dtype=np.int32) * 250
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.ravel()) for values in series
    ]

    tracemalloc.start()
    actual = risk._correlate(*list_arrays)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < series.nbytes / 2
    assert actual.field("common_days").to_pylist() == [250] * 10_000
    expected = [np.corrcoef(left, right)[0, 1] for left, right in zip(*series)]
    np.testing.assert_allclose(
        actual.field("correlation"), expected, rtol=0, atol=1e-12
    )


def test_owner_clustering_collects_only_model_parameters(spark, monkeypatch):
    ranked_df = spark.range(2_000).selectExpr("id % 97 AS owner_id", "id % 200 AS rank")
    collected_tables = []
    original_to_arrow = type(ranked_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(ranked_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(tastes, "STEPS", 2)

    assert tastes.cluster_owners_by_purchases(ranked_df).count() == 97
    assert len(collected_tables) == 2 and all(
        table.nbytes < 5 * 200 * tastes.NUM_CLUSTERS for table in collected_tables
    )
