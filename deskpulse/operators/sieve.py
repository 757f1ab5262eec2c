"""Bloom filters that select candidate rows for a join or window, so the rest avoid a shuffle.

The filter is a bitmap of key hashes, which Spark builds as a scalar subquery. It has no false negatives
but some false positives, so an exact check must follow. Its size is capped: too many keys only raise
the false-positive rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from deskpulse.operators.joins import null_safe_join

# Maximum bitmap size in 64-bit words (32 MB).
_MAX_WORDS = 2**22
_WORDS_PER_BLOCK = 2**15


def bloom_might_contain(
    hashes: DataFrame, probe_hash: Column, expected_items: int
) -> Column:
    """Return a non-null predicate that is true if ``probe_hash`` may be in the single-column ``hashes``.

    With ``expected_items`` hashes, the false-positive rate is about 1 in 64.
    """
    num_words = min(expected_items + 1, _MAX_WORDS)

    def word_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 6), lit(num_words)).cast("int")

    def bit_mask(hash_value: Column) -> Column:
        return call_function(
            "shiftleft", expr("1L"), hash_value.bitwiseAND(63).cast("int")
        )

    hash_bits = hashes.toDF("hash").select(
        word_index(col("hash")).alias("word"), bit_mask(col("hash")).alias("bits")
    )
    zero_words = hashes.sparkSession.range(
        0, num_words, 1, num_words // 2**18 + 1
    ).selectExpr("INT(id) AS word", "0L AS bits")
    bitmap = (
        hash_bits.unionByName(zero_words)
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
        .groupBy(expr(f"word DIV {_WORDS_PER_BLOCK}").alias("block"))
        .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        .agg(expr("flatten(sort_array(collect_list(struct(block, words))).words)"))
    )
    return (
        ~get(bitmap.scalar(), word_index(probe_hash))
        .bitwiseAND(bit_mask(probe_hash))
        .eqNullSafe(0)
    )


def build_bloom_predicate(scope: DataFrame) -> Column:
    """Build a Bloom filter predicate on all columns of the materialized ``scope``. False positives are possible."""
    key_hash = xxhash64(*scope.columns)
    return bloom_might_contain(scope.select(key_hash), key_hash, scope.count())


def anti_join(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows with no match in ``scope``, shuffling only Bloom filter hits. Join key types must match."""
    might_match = build_bloom_predicate(scope)
    return rows.filter(~might_match).union(
        null_safe_join(rows.filter(might_match), scope, scope.columns, "anti")
    )
