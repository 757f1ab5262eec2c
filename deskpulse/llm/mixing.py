"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split
into blocks of equal token count. The mix is a sequence of slots, one per block. Each slot's golden-ratio
point falls in the cumulative weight range of one source, and the source's n-th slot gets its n-th block.
As a result, every contiguous range of the mix, not just the whole, approximates the target proportions.

Positions and ranks use two-level prefix sums, so a source of any size is distributed across tasks. Only
the table with one row per source is sorted in a single partition.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from deskpulse.llm.tables import (
    AliasedFrame,
    hash_bucket,
    explode_salts,
    with_salt,
    collect_salt_mask,
    with_exclusive_prefix_sum,
    workspace,
)
from deskpulse.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. Tokens are delimited by ASCII whitespace.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is assigned cyclically to the sources in
    code point order, nulls last. The mix has ``budget`` times the corpus's token count. Each source is capped
    at ``max_epochs`` times its own token count, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget < 0
            or min(self.max_epochs, self.block_tokens) < 1
        ):
            raise ValueError(
                "A recipe needs weights and a budget of 0 or more, and epochs and blocks of 1 or more"
            )


class MixResult(NamedTuple):
    """A mix in training order, with per-document sampling statistics."""

    # slot, slot_offset, source, doc_id, epoch, first_token, tokens: one row per document segment in a block.
    pieces: DataFrame
    # doc_id, size, source_size, target, taken, source, first_slot, fingerprint: one row per input row.
    documents: DataFrame


def mix_sources(docs: DataFrame, settings: MixSettings) -> MixResult:
    """Mix ``docs`` by the required ``source`` column. Each source contributes its rounded target token count.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled, and a long
    text spans as many blocks as it needs. Rows with a null or duplicate id are treated as regular documents.
    Empty input produces an empty mix, and other columns are ignored. The result depends only on the rows
    and the settings, not on how the rows are partitioned.
    """
    with workspace() as store:
        token_counts = store(_with_token_counts(AliasedFrame(docs)), "mix-sizes")
        sources = materialize(_targets(token_counts, settings), "mix-sources")
        shuffled_docs = materialize(
            _assign_shuffled_positions(token_counts, sources, settings), "mix-documents"
        )
    segments = _split_into_blocks(shuffled_docs, settings).join(
        _build_slot_schedule(sources), ["source_rank", "block"]
    )
    sample_stats = segments.groupBy("row").agg(
        F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")
    )
    documents = shuffled_docs.join(sample_stats, "row", "left").fillna({"taken": 0})
    return MixResult(
        segments.select(
            "slot", "slot_offset", "source", "doc_id", "epoch", "first_token", "tokens"
        ),
        documents.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
            "fingerprint",
        ),
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``mix_sources`` samples it, preserving all columns.

    Texts are not split: the document that crosses a source's target is included if at least half is sampled.
    Rows with the same id, source and text are all represented by one of them.
    """
    repeat_count = (
        F.sum(F.round(try_divide("taken", "size"))).cast("int").alias("times")
    )
    grouped_stats = mix_sources(docs, settings).documents.groupBy(
        concat_ws(":", "doc_id", "fingerprint").alias("key")
    )
    docs = AliasedFrame(docs)
    df = docs.rows.withColumn("key", concat_ws(":", docs.doc_id, _fingerprint(docs)))
    df = docs.one_per(
        df.join(grouped_stats.agg(repeat_count).filter("times > 0"), "key"), "key"
    )
    return docs.restore(df.withColumn("turn", explode(sequence(lit(1), "times"))))


def golden_stride(n_slots: int) -> int:
    """Return the stride of the golden-ratio sequence modulo ``n_slots``.

    The stride is coprime to ``n_slots``, so every point is visited once and each source gets its exact block
    count. Among strides near the golden section, the smallest sum of continued-fraction terms is the most uniform.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _GOLDEN_FRACTION)
    coprime_strides = [
        stride
        for stride in range(max(1, ideal - 64), ideal + 65)
        if math.gcd(stride, n_slots) == 1
    ]
    return min(
        coprime_strides,
        key=lambda stride: (sum_continued_fraction_terms(stride), abs(stride - ideal)),
    )


def _fingerprint(docs: AliasedFrame) -> Column:
    return xxhash64(docs.doc_id, docs["source"].cast("string"), docs.text)


def _with_token_counts(docs: AliasedFrame) -> DataFrame:
    token_counts = docs.rows.select(
        monotonically_increasing_id().alias("row"),
        docs.doc_id.alias("doc_id"),
        docs["source"].cast("string").alias("source"),
        regexp_count(docs.text, lit(_WORD_PATTERN)).cast("long").alias("size"),
        _fingerprint(docs).alias("fingerprint"),
    )
    return with_salt(token_counts, "row")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_rank") % len(weights)
        ]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    mapped_weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _targets(token_counts: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's token target and its range of ``blocks`` points starting at ``first_point``.

    Uses water-filling: sources saturate in order of limit-to-weight ratio. Assuming all preceding sources are
    saturated gives a tokens-per-weight level for the rest, and the highest such level exhausts the budget.
    """
    source_window = Window.orderBy(col("source").asc_nulls_last())
    sources = (
        token_counts.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            count("*").alias("documents"),
            collect_salt_mask(),
        )
        .withColumn("source_rank", row_number().over(source_window) - 1)
        .withColumn("weight", _source_weight(settings.weights))
    )
    weight = col("weight")
    global_window = Window.partitionBy()
    limit = when(weight > 0, col("source_size") * settings.max_epochs).otherwise(0)
    saturation_order = (try_divide(limit, weight), col("source_rank"))
    saturated_tokens = F.sum(limit).over(Window.orderBy(*saturation_order)) - limit
    remaining_weight = F.sum(weight).over(Window.orderBy(*map(desc, saturation_order)))
    level = try_divide(
        F.sum("source_size").over(global_window) * float(settings.budget)
        - saturated_tokens,
        remaining_weight,
    )
    return (
        sources.withColumn("level", coalesce(level, lit(0.0)))
        .withColumn(
            "target",
            least(limit.cast("double"), F.max("level").over(global_window) * weight),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / settings.block_tokens))
        .withColumn("first_point", F.sum("blocks").over(source_window) - col("blocks"))
    )


def _assign_shuffled_positions(
    token_counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add each document's source statistics and its ``position`` in the source's shuffled token stream."""
    source_stats = explode_salts(sources).withColumnsRenamed(
        {"source": "of_source", "salt": "of_salt"}
    )
    df = token_counts.join(
        source_stats, expr("source <=> of_source AND salt = of_salt")
    ).select(
        *token_counts.drop("salt").columns,
        "source_rank",
        "source_size",
        "documents",
        "target",
        "quota",
    )
    df = df.withColumn("draw", xxhash64("fingerprint", lit(settings.seed)))
    bucket = hash_bucket(ceil(sqrt("documents")), "draw")
    return with_exclusive_prefix_sum(
        df, "position", col("size"), "source_rank", bucket, ["draw", "doc_id", "row"]
    )


def _split_into_blocks(shuffled_docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Repeat documents for each epoch, truncate at the source's quota and split at block boundaries."""
    begin = col("begin")
    end = col("end")
    block_start = col("block") * settings.block_tokens
    doc_epochs = (
        shuffled_docs.withColumn(
            "epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1)))
        )
        .withColumn("begin", col("epoch") * col("source_size") + col("position"))
        .withColumn("end", least(begin + col("size"), "quota"))
        .filter(begin < end)
    )
    block_ids = expr(
        f"sequence(begin div {settings.block_tokens}, (end - 1) div {settings.block_tokens})"
    )
    segment_start = greatest(begin, block_start)
    return doc_epochs.withColumn("block", explode(block_ids)).withColumns(
        {
            "slot_offset": segment_start - block_start,
            "first_token": segment_start - begin,
            "tokens": least(end, block_start + settings.block_tokens) - segment_start,
        }
    )


def _build_slot_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to the source whose range contains its point, with ``block`` as its rank in that source."""
    n_slots = sources.agg(F.sum("blocks")).first()[0] or 1
    bin_size = math.isqrt(n_slots)
    point = (col("slot").cast("decimal(19,0)") * golden_stride(n_slots) % n_slots).cast(
        "long"
    )
    slots = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    # Replicate each source to every bin its range overlaps, turning the range join into an equi-join.
    bins = expr(
        f"explode(sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size}))"
    )
    ranges = sources.filter("blocks > 0").select(
        "source_rank", "first_point", "blocks", bins.alias("arc")
    )
    assigned_slots = (
        slots.withColumn("arc", expr(f"point div {bin_size}"))
        .join(ranges, "arc")
        .filter("point >= first_point AND point < first_point + blocks")
        .select("slot", "source_rank")
    )
    return with_exclusive_prefix_sum(
        assigned_slots,
        "block",
        lit(1),
        "source_rank",
        expr(f"slot div {bin_size}"),
        ["slot"],
    )
