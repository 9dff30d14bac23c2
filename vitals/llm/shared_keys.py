"""Find keys shared by two or more distinct nodes, optimised for data where almost every key is unique.

Keys are range-partitioned and packed into binary blocks for the shuffle. Only shared keys are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vitals.llm.arrays import Ragged, run_offsets

_KEYS_PER_PACK = 900_000
_KEYS_PER_SHARD = 500_000


def find_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
    estimated_keys: int,
) -> DataFrame:
    """Return the (`key`, `node`) pairs of keys shared by multiple nodes. Duplicate input pairs may remain duplicated.

    `extract_keys` maps a record batch to uniformly distributed unsigned 64-bit keys and their nodes. `estimated_keys`
    is the approximate total number of keys.
    """
    num_shards = estimated_keys // _KEYS_PER_SHARD + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for keys, nodes in (
            pairs for batch in batches for pairs in extract_keys(batch)
        ):
            buffer.append((keys, nodes))
            if (num_buffered := num_buffered + len(keys)) >= _KEYS_PER_PACK:
                yield from _pack_into_shards(
                    *map(np.concatenate, zip(*buffer, strict=True)), num_shards
                )
                buffer, num_buffered = [], 0
        if num_buffered:
            yield from _pack_into_shards(
                *map(np.concatenate, zip(*buffer, strict=True)), num_shards
            )

    packed_df = df.mapInArrow(
        pack_partition, "shard long, settled boolean, keys binary, nodes binary"
    )
    return packed_df.groupBy("shard").applyInArrow(
        _find_shared_in_shard, "key long, node long"
    )


def _sort_and_deduplicate_pairs(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pairs by key and drop adjacent duplicates. Return the keys, nodes and offsets of each key's run."""
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    keep_mask = np.ones(len(keys), bool)
    keep_mask[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    return keys[keep_mask], nodes[keep_mask], run_offsets(keys[keep_mask])


def _pack_into_shards(
    keys: np.ndarray, nodes: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition (key, node) pairs into shards and pack them into binary blocks.

    Two nodes are enough for a shard to detect a shared key. Further pairs are flagged `settled` and can go to any
    shard, so they are routed by input partition id. This avoids skew from hot keys, such as one in a third of all nodes.
    """
    keys, nodes, _ = _sort_and_deduplicate_pairs(keys, nodes)
    is_known_shared = np.zeros(len(keys), bool)
    is_known_shared[2:] = keys[2:] == keys[:-2]
    range_shards = (((keys >> 32) * np.uint64(num_shards)) >> 32).view(np.int64)
    target_shards = np.where(
        is_known_shared, TaskContext.get().partitionId() % num_shards, range_shards
    )
    for settled in (False, True):
        mask = is_known_shared == settled
        offsets = run_offsets(target_shards[mask])
        metadata_columns = [
            target_shards[mask][offsets[:-1]],
            np.full(len(offsets) - 1, settled),
        ]
        blocks = [
            Ragged(values[mask], offsets).to_binary().cast(pa.binary())
            for values in (keys, nodes)
        ]
        yield pa.record_batch(
            [*metadata_columns, *blocks], ["shard", "settled", "keys", "nodes"]
        )


def _unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    return [
        Ragged.from_binary(blocks[name].combine_chunks(), np.int64).values
        for name in ("keys", "nodes")
    ]


def _find_shared_in_shard(shard: pa.Table) -> pa.Table:
    known_shared = pa.table(
        _unpack_blocks(shard.filter(shard["settled"])), ["key", "node"]
    )
    keys, nodes, offsets = _sort_and_deduplicate_pairs(
        *_unpack_blocks(shard.filter(pc.invert(shard["settled"])))
    )
    is_shared = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    return pa.concat_tables(
        [known_shared, pa.table({"key": keys[is_shared], "node": nodes[is_shared]})]
    )
