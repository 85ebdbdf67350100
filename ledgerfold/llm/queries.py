"""Corpus jobs that read the ``documents``, ``labels`` and ``embeddings`` tables in a directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.domains import DomainModel, train_domain_model
from ledgerfold.llm.language import identify_languages, train_language_model
from ledgerfold.llm.mixing import compute_document_rates
from ledgerfold.llm.packing import pack_sequences
from ledgerfold.llm.pivot_index import PivotIndex
from ledgerfold.llm.simhash import find_near_duplicate_groups
from ledgerfold.llm.substrings import remove_repeated_passages
from ledgerfold.llm.tokens import Tokenizer
from ledgerfold.sources.tables import table_path

# Target fraction of training tokens for each domain.
DOMAIN_WEIGHTS = {"prose": 0.90, "low_quality": 0.07, "toxic": 0.03}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_model(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS`` on the labelled documents."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "prose")
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
    return train_domain_model(read_table(spark, data_dir, "documents"), labels)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each domain its target share of tokens."""
    model = train_quality_model(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    rates = compute_document_rates(
        docs, model, DOMAIN_WEIGHTS, Tokenizer.load().count()
    )
    posterior_cols = (
        F.col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(model.domains)
    )
    return rates.select("key.doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of every 50th embedding, excluding itself.

    Components are first quantized to integer units of 1/256, so scores and ties are exact.
    """
    quantized = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(256 * x)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the words left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences using token counts from the default tokenizer."""
    return pack_sequences(
        docs.select("doc_id", Tokenizer.load().count().alias("n_tokens"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return build_training_sequences(read_table(spark, data_dir, "documents"))
