"""Read and write a tokenised corpus as bit-packed files with random access.

A folder contains `part-NNNNNN.tokens` files, whose names sort in document order, and a Parquet table `index`.
Each file starts with `MAGIC` and one byte for the bits per token id, followed by byte-aligned blocks of whole
documents. The index has one row per block: its `file`, byte `offset` and `bits`, the corpus position `start` of its
first token, its token `count`, and the `doc_ids` and `lengths` of its documents. The location of any token can
therefore be computed from the index.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    greatest,
    least,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitals.llm.arrays import Ragged, bounded_slices, lengths_to_offsets, text_slices
from vitals.llm.bit_packing import (
    LANES,
    required_bit_width,
    pack_bits,
    packed_size,
    unpack_bits,
)
from vitals.llm.byte_bpe import TextEncoder, vocabulary_size
from vitals.llm.files import resolve_folder_uri, open_file, published_file
from vitals.llm.frames import document_key, text_of
from vitals.session import Scratch

MAGIC = b"VTOKEN1"
_ENCODE_SLICE_BYTES = 2 << 20
_BLOCK_COLUMNS = "shard int, file string, offset long, start long, count long, doc_ids array<long>, lengths array<long>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 64 << 20,
    block_tokens: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text, append `end_id`, and write the token ids to a new folder in ascending document id order.

    `tokenizer_file` is a JSON file from the `tokenizers` library and is only needed on the driver. Each output file
    covers about `shard_bytes` of text. All rows are written, including duplicates. A null or empty text is encoded as
    just `end_id`, and null document ids sort last. The texts are shuffled once, to range-partition them by id.
    """
    spark = docs.sparkSession
    uri = resolve_folder_uri(spark, folder, fresh=True)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = required_bit_width(max(vocabulary_size(tokenizer_json), end_id + 1))
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_COLUMNS))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], _ENCODE_SLICE_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        name, start = f"part-{shard:06d}.tokens", 0
        with published_file(uri, name) as file:
            offset = file.write(MAGIC + bytes([bits]))
            for block, ids in _blocks(
                chain([first_chunk], chunks),
                TextEncoder(tokenizer_json),
                end_id,
                block_tokens,
            ):
                location = {
                    "shard": shard,
                    "file": name,
                    "offset": offset,
                    "start": start,
                    "count": len(ids),
                }
                offset += file.write(pack_bits(ids, bits))
                start += len(ids)
                yield pa.RecordBatch.from_pylist([location | block], schema)

    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text")
    )
    total_bytes = docs.agg(F.sum(octet_length(text_column))).first()[0] or 0
    num_shards = max(
        -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
    )
    sort_key = document_key("doc_id", "text")
    ordered = rows.repartitionByRange(num_shards, sort_key).sortWithinPartitions(
        sort_key["id"], sort_key["variant"]
    )
    with Scratch(spark, "token-blocks") as scratch:
        blocks = scratch.keep(ordered.mapInArrow(write_shard, _BLOCK_COLUMNS))
        _with_global_offsets(blocks).withColumn("bits", lit(bits)).write.parquet(
            _index_path(folder)
        )


def _blocks(
    chunks: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[tuple[dict, np.ndarray]]:
    """Encode whole documents into blocks of about `block_tokens` tokens, yielding each block's metadata and ids."""
    for chunk in chunks:
        encoded = encoder.encode(chunk["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        lengths = encoded.lengths + 1
        offsets = lengths_to_offsets(lengths)
        doc_ids = chunk["doc_id"].to_pylist()
        for rows in bounded_slices(lengths, block_tokens):
            yield {"doc_ids": doc_ids[rows], "lengths": lengths[rows]}, ids[
                offsets[rows.start] : offsets[rows.stop]
            ]


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Convert per-file token positions to corpus positions. The unpartitioned window has only one row per file."""
    totals = blocks.groupBy("shard").agg(F.sum("count").alias("total"))
    offsets = totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("earlier"),
    )
    return (
        blocks.join(offsets, "shard")
        .withColumn("start", col("start") + col("earlier"))
        .drop("shard", "earlier")
    )


def _index_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/index"


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the block index and resolve each file name to a full URI."""
    index = spark.read.parquet(_index_path(folder))
    return index.withColumn(
        "file", concat(lit(f"{resolve_folder_uri(spark, folder)}/"), "file")
    )


def _repartition_by_token_count(blocks: DataFrame) -> DataFrame:
    """Size partitions by the number of tokens to read, as an index row refers to far more data than Spark estimates."""
    num_partitions = (blocks.agg(F.sum("count")).first()[0] or 0) // (16 << 20) + 1
    return blocks.repartitionByRange(num_partitions, "start").sortWithinPartitions(
        "start"
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each block with `count` of its token ids, starting at index `skip`. Only the required bytes are read."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for uri, file_blocks in groupby(blocks, key=lambda block: block["file"]):
        with open_file(uri) as file:
            for block in file_blocks:
                bits, (groups, remainder) = block["bits"], divmod(block["skip"], LANES)
                data = file.read_at(
                    packed_size(remainder + block["count"], bits),
                    block["offset"] + groups * bits,
                )
                yield block, unpack_bits(data, remainder + block["count"], bits)[
                    remainder:
                ]


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or only `doc_ids`, as `doc_id`, `start` (corpus position), `n_tokens` and `token_ids`.

    `token_ids` is a binary column with four little-endian bytes per id, suitable for `numpy.frombuffer`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _read_blocks(batches):
            documents = Ragged(ids, lengths_to_offsets(block["lengths"]))
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + documents.offsets[:-1],
                "n_tokens": documents.lengths,
                "token_ids": documents.to_binary().cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    def read_documents(blocks: DataFrame) -> DataFrame:
        full_blocks = _repartition_by_token_count(blocks.withColumn("skip", lit(0)))
        return full_blocks.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    index = _read_index(spark, folder)
    if doc_ids is None:
        return read_documents(index)
    matching_blocks = index.where(
        exists("doc_ids", lambda doc_id: doc_id.isin(*doc_ids))
    )
    return read_documents(matching_blocks).where(col("doc_id").isin(*doc_ids))


def read_token_span(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus positions `[start, stop)`, as one (`start`, `token_ids`) row per block."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _read_blocks(batches):
            yield pa.record_batch(
                {"start": [block["start"]], "token_ids": [ids.tobytes()]}
            )

    low = greatest("start", lit(start))
    high = least(col("start") + col("count"), lit(stop))
    overlapping = (
        _read_index(spark, folder).where(low < high).drop("doc_ids", "lengths")
    )
    clipped = overlapping.withColumns(
        {"skip": low - col("start"), "count": high - low, "start": low}
    )
    return _repartition_by_token_count(clipped).mapInArrow(
        read_partition, "start long, token_ids binary"
    )
