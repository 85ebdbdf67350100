"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.frames import filter_without_pushdown, unwrap_row, wrap_row
from ledgerfold.llm.language import filter_by_language_score, train_language_model
from ledgerfold.llm.mixing import compute_document_rates, resample
from ledgerfold.llm.queries import (
    DOMAIN_WEIGHTS,
    train_quality_model,
    read_table,
    build_training_sequences,
)
from ledgerfold.llm.simhash import drop_near_duplicates
from ledgerfold.llm.substrings import remove_repeated_passages
from ledgerfold.llm.tokens import Tokenizer
from ledgerfold.workspace import output_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or clearly matches no known language.

    The model is trained on documents with a ``lang`` label, falling back to the ``documents``
    table in ``sf_dir`` if there are none. It also fills in null ``lang`` values.
    """
    model = train_language_model(docs)
    if not model.families:
        model = train_language_model(read_table(spark, sf_dir, "documents"))
    return filter_by_language_score(docs, model)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop fully duplicated documents.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        wrap_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    return unwrap_row(
        filter_without_pushdown(deduped_df, should_keep),
        text=F.col("text"),
        n_chars=n_chars,
    )


def domain_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights, dropping those with no tokens.

    The domain classifier is trained on the ``labels`` table in ``sf_dir``. If there are no labels,
    every row that has tokens is kept exactly once.
    """
    model = train_quality_model(spark, sf_dir)
    return resample(
        docs,
        compute_document_rates(docs, model, DOMAIN_WEIGHTS, Tokenizer.load().count()),
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens, including those of duplicate rows, into training sequences."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("domain_mixing", domain_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    base_dir = output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
