"""Tests for language identification on held-out text."""

import zlib

import numpy as np
import pyarrow.parquet as pq

from ledgerfold.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from ledgerfold.llm.queries import document_languages
from ledgerfold.sources.tables import table_path
from tests.llm.builders import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING = [(lang, prose(seed, 30, lang)) for lang in SYLLABLES for seed in range(40)]
HELD_OUT = [
    (lang, prose(seed, 25, lang)) for lang in SYLLABLES for seed in range(100, 130)
]
NO_LETTERS = [("south", None), ("south", ""), (None, "12 + 3 = € ½ 😀")]


def test_learns_families_and_distinguishes_related_languages(session):
    duplicates = TRAINING[:1] * 80
    model = train_language_model(
        make_dataframe(session, LABELLED_SCHEMA, TRAINING + NO_LETTERS + duplicates)
    )
    misleading_prefix_row = (
        "north",
        f"{prose(1, 200, 'sunny')} {prose(1, 100_000, 'north')}",
    )
    docs_df = with_conflicting_columns(
        make_dataframe(
            session, LABELLED_SCHEMA, [*HELD_OUT, *NO_LETTERS, misleading_prefix_row]
        ),
        "score",
    )

    result = identify_languages(docs_df, model).toArrow()

    assert model.families == [["nordic", "north"], ["south", "sunny"]]
    for lang, text, predicted, score in to_tuples(
        result, "lang", "text", "lang_pred", "score"
    ):
        if (lang, text) in NO_LETTERS:
            assert (predicted, score) == ("und", 0)
        else:
            assert predicted == lang and 0.9 < score <= 1
    assert_conflicting_columns_preserved(result)


def test_uses_explicit_families_and_rejects_unknown_script(session):
    families = [["south", "sunny", "absent"]]
    model = train_language_model(
        make_dataframe(session, LABELLED_SCHEMA, TRAINING), families, max_examples=60
    )
    rows = [(None, prose(500, 20, "sunny")), ("south", "文字 列車 電話"), *NO_LETTERS]

    filtered_df = filter_by_language_score(
        make_dataframe(session, LABELLED_SCHEMA, rows), model
    )

    assert model.families == [["south", "sunny"], ["nordic"], ["north"]]
    assert to_tuples(filtered_df.toArrow()) == [("sunny", rows[0][1])]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_handles_single_language_and_empty_training_sets(session):
    empty_df = make_dataframe(session, LABELLED_SCHEMA, [])
    single_lang_model = train_language_model(
        make_dataframe(session, LABELLED_SCHEMA, TRAINING[:3])
    )

    assert single_lang_model.predict(b"any text") == ("north", "north", 1)
    assert train_language_model(empty_df).predict(b"any text") == (None, "und", 0)
    assert identify_languages(empty_df, single_lang_model).isEmpty()


@job(document_languages, "sf0.01")
def test_predicts_language_of_held_out_documents(result, data_dir):
    true_langs = dict(
        to_tuples(pq.read_table(table_path(data_dir, "documents")), "doc_id", "lang")
    )
    rows = to_tuples(result, "doc_id", "held_out", "lang_pred")

    assert sorted(doc_id for doc_id, _, _ in rows) == sorted(true_langs)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    assert (
        np.mean(
            [lang == true_langs[doc_id] for doc_id, held_out, lang in rows if held_out]
        )
        > 0.97
    )
