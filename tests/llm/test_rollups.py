"""Test token counts and exactly-once incremental rollups."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerfold.llm.rollups import (
    TokenRollup,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    compute_token_counts,
)
from ledgerfold.llm.tokens import Tokenizer
from tests.llm.builders import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = [
    "Hello world",
    None,
    "",
    "<|endoftext|>",
    prose(1, 20_000),
    "xy" * 100_000,
    " " * 100_000,
]


def counts_of_odd_texts(spark, _):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, enumerate(TEXTS)), "n_tokens", "value"
    )
    return compute_token_counts(
        docs_df, [Tokenizer.load(name) for name in VOCABULARIES]
    )


@job(counts_of_odd_texts)
def test_token_counts_match_across_libraries_for_same_vocabulary(result):
    rows = sorted(to_tuples(result, "doc_id", "tokenizer", "n_tokens"))
    tiktoken_counts, json_counts, sentencepiece_counts = (
        [count for _, version, count in rows if version.startswith(f"{name}@")]
        for name in VOCABULARIES
    )

    assert (
        tiktoken_counts == json_counts
        and tiktoken_counts[:4] == [2, 0, 0, 7]
        and tiktoken_counts[-1] == 100_000
    )
    assert sentencepiece_counts[:3] == [2, 0, 0]
    assert_conflicting_columns_preserved(result)


def test_rollup_applies_inserts_deletes_and_updates_exactly_once(session, tmp_path):
    def make_counts(*rows):
        return with_conflicting_columns(
            make_dataframe(session, COUNTS_SCHEMA, rows), "n_docs"
        )

    def read_totals(after_batch=None):
        return set(
            to_tuples(TokenRollup(session, str(tmp_path)).totals(after_batch).toArrow())
        )

    rollup = TokenRollup(session, str(tmp_path))
    web_row = ("web", "en", "v1", 10)
    null_row = (None, None, "v1", None)
    assert read_totals() == set()
    assert rollup.commit(
        build_insert_deltas(
            make_counts(web_row, web_row, null_row, ("web", "en", "v2", 8))
        ),
        "load/1.0",
    )
    updates_df = build_update_deltas(
        make_counts(web_row), make_counts(("web", "de", "v1", 12))
    )
    assert rollup.commit(
        updates_df.union(build_delete_deltas(make_counts(null_row))), 7
    )
    assert rollup.commit(build_insert_deltas(make_counts()), 3)
    assert not rollup.commit(updates_df, 7) and not rollup.commit(
        updates_df, "load/1.0"
    )

    with pytest.raises(PySparkException):
        rollup.commit(
            build_insert_deltas(make_counts(web_row)).withColumn(
                "n_tokens", F.raise_error("lost")
            ),
            "dies",
        )
    with pytest.raises(ValueError, match="does not fit"):
        rollup.commit(build_delete_deltas(make_counts(web_row, web_row)), "too much")

    v2_totals = ("web", "en", "v2", 1, 8)
    assert rollup.batches() == ["load/1.0", "7", "3"]
    assert read_totals() == {
        ("web", "en", "v1", 1, 10),
        ("web", "de", "v1", 1, 12),
        v2_totals,
    }
    assert read_totals("load/1.0") == {
        (*web_row[:3], 2, 20),
        (None, None, "v1", 1, 0),
        v2_totals,
    }
