"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). Every query returns one row per input row. Texts and
token ids are reported as SHA-256 digests; the underlying operators return them in full.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from deskpulse.llm.bpe import BpeTokenizer, round_trip
from deskpulse.llm.embedding_dedup import find_near_duplicate_vectors
from deskpulse.llm.exact_dedup import find_exact_duplicates
from deskpulse.llm.license_templates import BASE_PHRASES
from deskpulse.llm.licenses import scan_licenses
from deskpulse.llm.minhash import SimilaritySettings, find_near_duplicates
from deskpulse.llm.mixing import MixSettings, mix_sources
from deskpulse.llm.quality import QualityModel, fit_quality, score_quality
from deskpulse.llm.substring_dedup import remove_repeated_words
from deskpulse.llm.suffix_dedup import remove_repeated_bytes
from deskpulse.llm.toxicity import fit_toxicity, score_toxicity
from deskpulse.llm.training import is_held_out
from deskpulse.storage.files import read_parquet

TRAINING_MIX = MixSettings(weights=(3, 1, 2), budget=1.5, max_epochs=2)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7

# (number of folds, index of the fold held out for evaluation)
_QUALITY_FOLD = (5, 0)
_TOXICITY_FOLD = (3, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, None, f"{data_dir}/{table_name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the byte-level BPE tokenizer (50,257 tokens) from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return BpeTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out fold."""
    return fit_quality(
        docs,
        _load_training_labels(docs.sparkSession, data_dir, "quality", _QUALITY_FOLD),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after normalizing its spelling. One third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD)
    )
    return _build_predictions(score_toxicity(docs, model), _TOXICITY_FOLD, MIN_TOXICITY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's size and target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mix.documents.drop("fingerprint")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the one with the largest id to keep."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% similarity on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. One fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        score_quality(docs, fit_quality_model(docs, data_dir)),
        _QUALITY_FOLD,
        MIN_QUALITY,
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, all matched licenses and highest match score."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin([phrase.label for phrase in BASE_PHRASES]),
    )
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        )
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with the same label and cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows that occur in an earlier document."""
    deduped = remove_repeated_words(read_table(spark, data_dir, "documents"), window=13)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    return labels.filter(~is_held_out(col("doc_id"), *fold))


def _build_predictions(
    scores: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    held_out = is_held_out(col("doc_id"), *fold)
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
