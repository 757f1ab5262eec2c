"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages but
the last preserve their input schema, including extra columns, and all handle empty input. Null text is
treated as an empty string, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from deskpulse.llm.bpe import round_trip
from deskpulse.llm.exact_dedup import drop_exact_duplicates
from deskpulse.llm.minhash import drop_near_duplicates
from deskpulse.llm.mixing import mix_documents
from deskpulse.llm.quality import drop_low_quality
from deskpulse.llm.queries import (
    MIN_QUALITY,
    TRAINING_MIX,
    load_tokenizer,
    fit_quality_model,
    read_table,
)
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir), MIN_QUALITY)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (a single row if ids tie)."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity). Null ids are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times."""
    return mix_documents(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, packed as 32-bit integers, and the SHA-256 hash of the decoded text."""
    encoded = round_trip(docs, load_tokenizer())
    return encoded.select(
        "doc_id",
        "n_tokens",
        "packed_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written under the stage name to ``output_dir`` (default: the shared folder).
    The stage's scratch tables are removed before the next stage reads that output.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = OutputFolder.at(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs
