"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from deskpulse.storage.scratch import materialized

Store = Callable[[DataFrame, str], DataFrame]

# One salt per bit of a long, so a built-in aggregate can track a group's salts as a bitmask.
NUM_SALTS = 64


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared scratch storage until the context exits."""
    with ExitStack() as stack:
        yield lambda rows, label: stack.enter_context(materialized(rows, label))


class AliasedFrame:
    """DataFrame wrapper that aliases input columns by position to avoid name collisions with temporary columns."""

    def __init__(self, rows: DataFrame):
        self._names = rows.columns
        self.columns = [f"_{position}" for position in range(len(self._names))]
        self.rows = rows.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        """Return the first column whose original name matches ``name`` exactly."""
        if name not in self._names:
            raise ValueError(
                f"The input has no column {name}, only {', '.join(self._names)}"
            )
        return col(self.columns[self._names.index(name)])

    @property
    def doc_id(self) -> Column:
        return self["doc_id"].cast("long")

    @property
    def text(self) -> Column:
        return coalesce(self["text"].cast("string"), lit(""))

    def one_per(self, rows: DataFrame, key: str) -> DataFrame:
        """Deduplicate by ``key``, breaking ties with a hash of the original columns."""
        window_spec = Window.partitionBy(key).orderBy(
            xxhash64(struct(*self.columns).cast("string"))
        )
        return rows.withColumn("place", row_number().over(window_spec)).filter(
            "place = 1"
        )

    def restore(self, rows: DataFrame) -> DataFrame:
        """Select only the original columns and restore their names."""
        return rows.select(self.columns).toDF(*self._names)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    docs = AliasedFrame(docs)
    return docs.rows.select(docs.doc_id.alias("doc_id"), docs.text.alias("text"))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in [0, ``num_buckets``), so assignments are stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def with_salt(rows: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``columns``, to spread out skewed groups."""
    return rows.withColumn("salt", hash_bucket(NUM_SALTS, *columns).cast("int"))


def collect_salt_mask() -> Column:
    """Aggregate a group's salt values into a bitmask named ``salts``."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per salt in its bitmask, for a join on the group key and ``salt``."""
    return (
        groups.withColumn("salt", explode(sequence(lit(0), lit(NUM_SALTS - 1))))
        .filter(bit_get("salts", "salt") == 1)
        .drop("salts")
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, using a salted join because a window would send a whole group to one task.

    ``salt_by`` should be a column that varies within a group. Groups that fail ``having`` and rows with
    a null key are dropped.
    """
    rows = with_salt(rows, salt_by)
    groups = rows.groupBy(*keys).agg(*aggregates, collect_salt_mask())
    groups = groups if having is None else groups.filter(having)
    return rows.join(explode_salts(groups), [*keys, "salt"]).drop("salt")


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    key: str,
    segment: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same key, ordered by ``segment`` and then ``order_by``.

    Segments are summed independently, so only a key's segment subtotals are shuffled to a single task.
    """
    rows = rows.withColumn("stretch", segment)
    preceding_total = F.sum("total").over(
        Window.partitionBy(key).orderBy("stretch")
    ) - col("total")
    segment_offsets = rows.groupBy(key, "stretch").agg(F.sum(value).alias("total"))
    segment_offsets = segment_offsets.select(
        key, "stretch", preceding_total.alias("base")
    )
    segment_window = (
        Window.partitionBy(key, "stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("base") + F.sum(value).over(segment_window) - value
    return (
        rows.join(segment_offsets, [key, "stretch"])
        .withColumn(name, prefix_sum)
        .drop("stretch", "base")
    )


def split_into_tiles(
    members: DataFrame, id_col: str, active: Column, weight: Column
) -> DataFrame:
    """Split each ``cell`` into tiles so that every active member shares a tile with every other member.

    Active and inactive members are hashed into separate chunks, each with a total ``weight`` of about 1.
    A tile pairs two chunks, or a chunk with itself, and its lower chunk is always active. Adds ``chunk``
    and the tile's ``low`` and ``high`` chunk ids. Cells with no active members produce no tiles.
    """
    columns = members.columns
    n_active, n_inactive, chunk, partner = map(
        col, ("actives", "others", "chunk", "partner")
    )
    with_counts = with_group_totals(
        members,
        ["cell"],
        id_col,
        ceil(F.sum(when(active, weight).otherwise(0).cast("decimal(20,9)")))
        .cast("long")
        .alias("actives"),
        ceil(F.sum(when(active, 0).otherwise(weight).cast("decimal(20,9)")))
        .cast("long")
        .alias("others"),
        having=n_active > 0,
    )
    chunk_id = when(active, hash_bucket(n_active, id_col, "cell")).otherwise(
        n_active + hash_bucket(n_inactive, id_col, "cell")
    )
    partner_ids = sequence(
        lit(0), when(active, n_active + n_inactive).otherwise(n_active) - 1
    )
    return with_counts.select(
        *columns, chunk_id.alias("chunk"), explode(partner_ids).alias("partner")
    ).select(
        *columns,
        "chunk",
        least(chunk, partner).alias("low"),
        greatest(chunk, partner).alias("high"),
    )
