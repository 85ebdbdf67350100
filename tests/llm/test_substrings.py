"""Test repeated passage removal against a brute-force scan of every window."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerfold.llm.queries import repeated_passages
from ledgerfold.llm.recompression import combine, window_anchors
from ledgerfold.llm.substrings import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    reference_table,
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)


def fingerprint_words(words):
    word_ids = np.array(words, np.uint64) + np.uint64(1)
    return combine(word_ids, word_ids)


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 60), st.sampled_from([1, 2, 3, 50]), st.integers(0, 2**32))
def test_window_anchor_is_independent_of_context(width, vocab_size, seed):
    rng = random.Random(seed)
    pattern = rng.choices(range(vocab_size), k=rng.choice([2, 3, width]))
    window = (pattern * width)[:width]
    text = []
    starts = []
    for _ in range(12):
        starts.append(len(text))
        noise = rng.choices(range(vocab_size), k=rng.randint(0, 6))
        text += window + rng.choice([noise, pattern, window[-1:] * 3])

    assert (
        len(set(window_anchors(fingerprint_words(text), np.array(starts), width))) == 1
    )


@pytest.mark.parametrize(("width", "most"), [(13, 0.45), (50, 0.1)])
def test_most_adjacent_windows_share_an_anchor(width, most):
    anchors = window_anchors(
        fingerprint_words(range(20_000)), np.arange(20_000 - width), width
    )

    assert len(set(anchors)) < most * len(anchors)


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = prose(0, 70).split()
    rows = [
        (-5, None),
        (-4, ""),
        (-3, " \t\n"),
        (None, " ".join(passage)),
        (1, "a " * 80),
    ]
    rows += [
        (2, "a " * 60 + "b"),
        (3, "a b " * 50),
        (4, "b a\x0b" * 50),
        (5, "a\u00a0a " * 60),
    ]
    rows += [(6, prose(6, 60))] * 2 + [
        (6, prose(7, 60)),
        (7, prose(7, 60) + " " + prose(6, 60)),
    ]
    rows += [(8, f"{prose(8, 60)} {prose(8, 60)}"), (9, " ".join(passage).upper())]
    rows += [(10, prose(10, 60_000)), (11, f"{prose(11, 500)}\n{prose(10, 60_000)}")]
    for doc_id in range(20, 220):
        start = rng.randrange(20)
        shared_words = passage[start : start + rng.choice([12, 13, 14, 49, 50])]
        low_entropy_words = rng.choices("xy", k=30)
        rows.append(
            (
                doc_id,
                " ".join(
                    [prose(doc_id, rng.randrange(5)), *shared_words, *low_entropy_words]
                ),
            )
        )
    return rows


def brute_force_deduplicate(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_seen.setdefault(b" ".join(words[start : start + width]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_mask = np.zeros(len(words), bool)
        for start in range(0 if doc_id is None else len(words) - width + 1):
            if first_seen[b" ".join(words[start : start + width])] < doc_id:
                removed_mask[start : start + width] = True
        remaining_words = tuple(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, remaining_words, len(words), removed_mask.sum()


def cut_odd_corpus(width, spark, _):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, make_edge_case_corpus()),
        "n_words",
        "name",
        "cut",
    )
    return remove_repeated_passages(docs_df.repartition(5), width)


@pytest.mark.parametrize(
    "width",
    [pytest.param(n, marks=job(partial(cut_odd_corpus, n))) for n in (1, 13, 50)],
)
def test_passage_removal_matches_reference_on_edge_cases(width, result):
    actual = [
        (doc_id, tuple((text or "").encode().split()), *counts)
        for doc_id, text, *counts in to_tuples(
            result, "doc_id", "text", "n_words", "n_removed"
        )
    ]

    assert Counter(actual) == Counter(
        brute_force_deduplicate(make_edge_case_corpus(), width)
    )
    assert_conflicting_columns_preserved(result)


def make_repetitive_corpus():
    passage = prose(1, 20)
    texts = [
        passage,
        "buy now " * 30,
        f"{passage} x {passage} y {passage}",
        "now buy " * 500,
    ]
    return list(enumerate([*texts, f"{prose(2, 20)} {passage} {prose(2, 20)}"]))


def cut_each_in_its_own_task(spark, _):
    docs_df = make_dataframe(
        spark, DOCS_SCHEMA, make_repetitive_corpus()
    ).repartitionById(5, F.col("doc_id").cast("int"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return remove_repeated_passages(docs_df)


@job(cut_each_in_its_own_task)
def test_removes_all_repeats_of_passages_from_earlier_documents_only(result):
    assert result.sort_by("doc_id")["n_removed"].to_pylist() == [0, 0, 60, 1_000, 20]


def cut_spaced_texts(spark, _):
    rows = [(1, "p q"), (2, " A\n\np\tq  B\n"), (3, "C  p q\n"), (4, "p q"), (5, None)]
    return remove_repeated_passages(make_dataframe(spark, DOCS_SCHEMA, rows), 2)


@job(cut_spaced_texts)
def test_preserves_whitespace_in_remaining_text(result):
    assert result.sort_by("doc_id")["text"].to_pylist() == [
        "p q",
        " A\n\nB\n",
        "C",
        "",
        None,
    ]


@job(lambda spark, _: remove_repeated_passages(make_dataframe(spark, DOCS_SCHEMA, [])))
def test_empty_input_returns_no_rows(result):
    assert result.shape == (0, 4)


@job(repeated_passages, "sf0.001")
def test_repeated_passages_matches_reference(result, data_dir):
    assert sum(result["n_removed"].to_pylist()) > 0
    assert_same_rows(result, reference_table("repeated_passages", data_dir))
