"""Repartitioning before a partitioned write, using compressed blocks to shuffle far fewer bytes than a row-level shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def rebalance_compressed(
    df: DataFrame, partition_column: str, chunk_bytes: int = 16 * 2**20
) -> DataFrame:
    """Rebalance rows on ``partition_column``, which must be a non-null, low-cardinality string column.

    Rows are shuffled as compressed Parquet blocks. Each task serializes about ``chunk_bytes`` of input at a time.
    """

    def serialize_chunk(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk).sort_by(partition_column)
        start = 0
        for group in table[partition_column].value_counts().to_pylist():
            block = pa.BufferOutputStream()
            pq.write_table(
                table.slice(start, group["counts"]),
                block,
                compression="zstd",
                use_dictionary=False,
            )
            start += group["counts"]
            yield pa.record_batch(
                {"key": [group["values"]], "block": [block.getvalue().to_pybytes()]}
            )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(buffered.nbytes for buffered in chunk) >= chunk_bytes:
                yield from serialize_chunk(chunk)
                chunk = []
        if chunk:
            yield from serialize_chunk(chunk)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(pa.BufferReader(block.as_py())).iter_batches(
                    use_threads=False
                )

    return (
        df.mapInArrow(serialize, "key STRING, block BINARY")
        .hint("rebalance", "key")
        .mapInArrow(deserialize, df.schema)
    )
