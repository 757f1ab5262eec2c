"""Deduplication by key and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number, xxhash64

from deskpulse.operators.joins import semi_join
from deskpulse.operators.sieve import bloom_might_contain

# A Bloom filter sized by this ratio yields at most one false positive per eight duplicate rows.
_ROWS_PER_REPEATED_KEY = 16


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal.

    Spark plans a filter on the row number as a window group limit on both sides of the shuffle, so each
    map task emits at most one row per key, however many duplicates it reads. The leading hash lets both
    sorts compare one integer instead of ids that share long prefixes.
    """
    key_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    return (
        df.withColumn("_place", row_number().over(key_window))
        .filter("_place = 1")
        .drop("_place")
    )


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest values in the ``order`` columns for each key. Nulls sort lowest."""
    return keep_first_per_key(df, keys, [desc(column) for column in order])


def _find_duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter("count > 1")
        .select("_key_hash")
    )


def is_duplicate_candidate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every duplicate key in ``df``, with few false positives. Only hashes are shuffled."""
    return bloom_might_contain(
        _find_duplicate_key_hashes(df, keys),
        xxhash64(*keys),
        df.count() // _ROWS_PER_REPEATED_KEY,
    )


def filter_duplicate_candidates(df: DataFrame, *keys: str) -> DataFrame:
    """Return all rows with duplicate keys, plus rare false positives from hash collisions.

    When most keys are unique, counting hashes eliminates them far more cheaply than comparing strings. A Bloom
    filter drops them before the join, which would shuffle them all once there are too many duplicates to broadcast.
    """
    hashed = df.filter(is_duplicate_candidate(df, keys)).withColumn(
        "_key_hash", xxhash64(*keys)
    )
    return semi_join(hashed, _find_duplicate_key_hashes(df, keys)).drop("_key_hash")
