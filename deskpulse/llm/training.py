"""Sampling and holdout selection for classifier training data."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    crc32,
    octet_length,
    xxhash64,
)

from deskpulse.llm.tables import AliasedFrame, select_document_texts


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int


def is_held_out(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of whole documents; ``labels`` has ``doc_id`` and ``label``.

    Ids are sampled in hash order, skipping any that would exceed ``limits``. Null ids, labels other than
    0 or 1, and ids with conflicting labels are excluded. Rows that share an id are sampled together.
    """
    labels = AliasedFrame(labels)
    texts = select_document_texts(docs)
    candidates = (
        labels.rows.select(
            labels.doc_id.alias("doc_id"),
            labels["label"].try_cast("double").alias("label"),
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("doc_id").distinct(), "doc_id")
        .select("doc_id", col("label").cast("int"), xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(limits.rows)
    )
    grouped = texts.join(broadcast(candidates), "doc_id").groupBy(
        "draw", "doc_id", "label"
    )
    selected = []
    remaining_rows = limits.rows
    remaining_bytes = limits.text_bytes
    for _, doc_id, label, num_rows, num_bytes in sorted(
        grouped.agg(count("*"), F.sum(octet_length("text"))).collect()
    ):
        if num_rows <= remaining_rows and num_bytes <= remaining_bytes:
            selected.append({"doc_id": doc_id, "label": label})
            remaining_rows = remaining_rows - num_rows
            remaining_bytes = remaining_bytes - num_bytes
    selected = pa.Table.from_pylist(
        selected, pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    )
    return texts.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id"
    ).select("text", "label")
