"""Exact deduplication with skew-resistant aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: per input partition, per salt, and globally. Every stage
groups by digest and full text, so different texts are never merged, and a heavily duplicated text
reaches the final stage only once per salt. Results are attached to the input rows with a salted join
that does not shuffle the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, sha2, spark_partition_id, struct

from deskpulse.llm.tables import (
    AliasedFrame,
    select_document_texts,
    explode_salts,
    with_salt,
    collect_salt_mask,
)
from deskpulse.storage.scratch import materialize

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, merge_salts: int = 16, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each input row.

    Among identical texts of any length, the one with the largest id is kept. Null text is treated as empty,
    and null ids rank lowest. Rows with the same id and text each count toward ``group_size`` and get the
    same ``kept`` value. An empty table produces an empty result, and other columns are ignored. The result
    is exact for any ``digest`` function, even with hash collisions.
    """
    hashed_df = _with_digest(docs, digest)
    groups = materialize(_aggregate_by_text(hashed_df, merge_salts), "copy-groups")
    join_keys = ["digest", "salt"]
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # Hash collision: add the full text to the join keys so each row matches only its own group.
        groups = _aggregate_by_text(hashed_df, merge_salts, "text")
        join_keys = [*join_keys, "text"]
    return hashed_df.join(explode_salts(groups), join_keys).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, merge_salts: int = 16) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates`` with all their columns, exactly one per distinct text.

    Ties on id and text are broken by a hash of the remaining columns.
    """
    keep_keys = materialize(
        _aggregate_by_text(_with_digest(docs, sha256), merge_salts).select(
            "keep_id", "digest"
        ),
        "copy-winners",
    )
    docs = AliasedFrame(docs)
    keyed_df = docs.rows.withColumn(
        "key", struct(docs.doc_id.alias("keep_id"), sha256(docs.text).alias("digest"))
    )
    matched_df = keyed_df.join(
        keep_keys.select(struct("keep_id", "digest").alias("key")), "key", "left_semi"
    )
    return docs.restore(docs.one_per(matched_df, "key"))


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    return with_salt(select_document_texts(docs), "doc_id").withColumn(
        "digest", digest(col("text"))
    )


def _aggregate_by_text(
    df: DataFrame, merge_salts: int, *extra_columns: str
) -> DataFrame:
    """Aggregate to one row per distinct text.

    All rows in a partition share a merge salt, so the map-side combine of the first aggregation acts
    as the per-partition stage: each partition shuffles each distinct text only once.
    """
    partial_groups = (
        df.withColumn("merge_salt", spark_partition_id() % merge_salts)
        .groupBy("digest", "merge_salt", "text")
        .agg(
            F.max("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            collect_salt_mask(),
        )
    )
    groups = partial_groups.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        bit_or("salts").alias("salts"),
    )
    return groups.select("digest", "keep_id", "group_size", "salts", *extra_columns)
