"""End-to-end pipeline tests on a corpus with duplicates, repeated passages and edge cases."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from ledgerfold.sources.tables import table_path
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PASSAGE = prose(999, 60)


def texts():
    base_texts = {
        n: prose(n, 400) + (" spam junk" if n % 4 == 3 else "") for n in range(80)
    }
    edge_cases = {
        100: base_texts[0],
        101: base_texts[1].upper() + " la",
        102: f"{prose(102, 300)}\n{PASSAGE}",
        104: f"{PASSAGE}\n{prose(104, 300)}",
        105: PASSAGE,
        106: None,
        107: "",
        108: "1234 5678",
        None: prose(109, 400),
    }
    return base_texts | edge_cases


def write_corpus(spark, corpus_dir, documents, labels):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, documents), "n_words", "score", "copies"
    )
    docs_df.write.parquet(table_path(corpus_dir, "documents"))
    make_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        table_path(corpus_dir, "labels")
    )
    return corpus_dir


def run_on_planted_corpus(spark, data_dir):
    rows = [
        (n, text, None if n == 2 else "south", None, len(text or ""))
        for n, text in texts().items()
    ]
    labels = [(n, int(n % 4 != 3), 0) for n in range(60)] + [(61, None, None)]
    corpus_dir = write_corpus(spark, f"{data_dir}/planted", rows + rows[4:5], labels)
    return corpus_pipeline.run(spark, corpus_dir, output_dir=f"{corpus_dir}/stages")


@job(run_on_planted_corpus)
def test_each_stage_is_applied_and_preserves_clean_documents(result, data_dir):
    columns = pq.read_table(Path(data_dir, "planted", "documents.parquet")).column_names
    stages = [
        pq.read_table(Path(data_dir, "planted", "stages", name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    identified, deduplicated, trimmed, mixed = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )

    for stage in stages:
        assert stage.column_names == columns and set(stage["lang"].to_pylist()) == {
            "south"
        }
        assert all(
            len(text) == n_chars
            for text, n_chars in to_tuples(stage, "text", "n_chars")
        )
        assert_conflicting_columns_preserved(stage)
    assert texts().keys() - identified.keys() == {106, 107, 108}
    assert identified - deduplicated == {4: 1, 100: 1, 101: 1}
    assert deduplicated - trimmed == {105: 1}
    changed = {
        n: text
        for n, text in to_tuples(stages[2], "doc_id", "text")
        if text != texts()[n]
    }
    assert changed == {104: prose(104, 300)}
    assert all(mixed[n] for n in range(80) if n % 4 != 3)
    assert sum(mixed[n] for n in range(3, 80, 4)) < 12
    pieces = [
        piece for row_pieces in result["pieces"].to_pylist() for piece in row_pieces
    ]
    assert Counter(piece["doc_id"] for piece in pieces) == mixed


@job(
    lambda spark, data_dir: corpus_pipeline.run(
        spark, write_corpus(spark, f"{data_dir}/0", [], [])
    )
)
def test_all_stages_handle_empty_corpus(result):
    assert result.shape == (0, 5)
