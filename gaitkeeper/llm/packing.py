"""Pack documents into fixed-length training sequences with balanced compute cost.

With cross-document attention masked, a segment of n tokens costs about n + n^2 / crossover: dense
layers are linear and attention is quadratic. Sequences of equal length can therefore vary widely in
cost, and a training step waits for the most expensive one. To balance them, segments are assigned
longest first to the lowest-cost sequence with enough remaining capacity.

Each task packs its own partition in pools of a few thousand sequences. This is enough to balance
well, requires no shuffle, and leaves at most one partially filled sequence per pool.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring, xxhash64

from gaitkeeper.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    ragged_indices,
    split_text_batches,
)
from gaitkeeper.llm.documents import doc_id, text_bytes
from gaitkeeper.llm.tokens import ID_TYPE, encoder
from gaitkeeper.tasks import Batches, map_batches

# Length at which attention costs as much as the dense layers: 12 times a hidden size of 768.
CROSSOVER_TOKENS = 9_216
POOL_TOKENS = 4 << 20

_SEGMENT_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, padding long, cost double, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _SEGMENT_FIELDS)}>>"
)


def pack_sequences(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    *,
    max_tokens: int = 1_024,
    pad_id: int | None = None,
    crossover_tokens: float = CROSSOVER_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences (sequence_id, n_tokens, padding, cost, ids, pieces).

    Each document is encoded with the `tokenizers` file at `vocabulary` and terminated by `end_id`;
    null or empty text yields only that id. Every token is packed exactly once. A document is split
    if it exceeds `max_tokens` or does not fit in any sequence. Duplicate rows are packed separately.
    `ids` holds little-endian 32-bit integers, padded to `max_tokens` with `pad_id` (default
    `end_id`) unless `n_tokens` is a power of two.

    Ties are broken by document hash. Sequence ids are unique but not consecutive, and the result
    depends on the input partitioning.
    """
    if min(max_tokens, crossover_tokens, pool_tokens) <= 0:
        raise ValueError(
            "max_tokens, crossover_tokens and pool_tokens must be positive"
        )
    resolved_pad_id = end_id if pad_id is None else pad_id

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 32
        for doc_ids, token_ids, doc_sizes in _iter_token_pools(
            batches, vocabulary, end_id, pool_tokens
        ):
            packed = _pack_pool(
                doc_ids,
                token_ids,
                doc_sizes,
                max_tokens,
                resolved_pad_id,
                crossover_tokens,
            )
            yield packed.add_column(
                0, "sequence_id", pa.array(next_id + np.arange(len(packed)))
            )
            next_id += len(packed)

    texts = docs.select(doc_id(), text_bytes().alias("text"))
    # Sort so that a retried task produces the same sequences regardless of input row order.
    return map_batches(
        texts.sortWithinPartitions(xxhash64("doc_id", "text")),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its slice of the sequence's `ids`.

    `start` is the segment's token offset in its document, and `offset` is that in its sequence.
    """
    segments = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, byte_length = (
        col(name) * ID_TYPE.itemsize for name in ("offset", "length")
    )
    return segments.withColumn("ids", substring("ids", byte_offset + 1, byte_length))


def assign_by_cost(
    lengths: Sequence[int], capacities: Sequence[int], crossover_tokens: float
) -> Iterator[tuple[int, int, int, int]]:
    """Greedily assign items to sequences, yielding (sequence, item, offset in item, length).

    Items that do not fit in any sequence are deferred until the rest are placed, then split across
    the remaining gaps, largest first. Total capacity must be at least the total item length.
    """
    remaining = list(capacities)
    costs = [0.0] * len(capacities)
    # Items are processed longest first, so a sequence that fits one item also fits the next.
    capacity_heap = sorted(
        (-capacity, sequence) for sequence, capacity in enumerate(remaining)
    )
    cost_heap, deferred = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        while capacity_heap and -capacity_heap[0][0] >= length:
            _, sequence = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if not cost_heap:
            deferred.append(item)
            continue
        _, sequence = heapq.heappop(cost_heap)
        yield sequence, item, 0, length
        remaining[sequence] -= length
        costs[sequence] += _cost(length, crossover_tokens)
        heapq.heappush(capacity_heap, (-remaining[sequence], sequence))

    gap_heap = sorted(
        (-capacity, sequence) for sequence, capacity in enumerate(remaining) if capacity
    )
    for item in deferred:
        item_offset = 0
        while item_offset < lengths[item]:
            _, sequence = heapq.heappop(gap_heap)
            length = min(remaining[sequence], lengths[item] - item_offset)
            yield sequence, item, item_offset, length
            item_offset += length
            remaining[sequence] -= length
            if remaining[sequence]:
                heapq.heappush(gap_heap, (-remaining[sequence], sequence))


def _cost(length: int | np.ndarray, crossover_tokens: float) -> float | np.ndarray:
    return length + length * length / crossover_tokens


def _iter_token_pools(
    batches: Batches, vocabulary: str, end_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, token ids, document sizes) in pools of about `pool_tokens` tokens."""
    doc_ids, token_ids, doc_sizes = [], [], []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        pool = (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(doc_sizes),
        )
        del doc_ids[:], token_ids[:], doc_sizes[:]
        return pool

    for batch in split_text_batches(batches, max(1, pool_tokens // 2)):
        encoded, offsets = encoder(vocabulary).encode(batch["text"], end_id)
        doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
        token_ids.append(encoded)
        doc_sizes.append(np.diff(offsets))
        if sum(map(len, token_ids)) >= pool_tokens:
            yield flush()
    if token_ids:
        yield flush()


def _pack_pool(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_sizes: np.ndarray,
    max_tokens: int,
    pad_id: int,
    crossover_tokens: float,
) -> pa.RecordBatch:
    doc_indices, chunk_indices = ragged_indices(-(-doc_sizes // max_tokens))
    chunk_sizes = np.minimum(
        doc_sizes[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    n_tokens = np.minimum(
        len(token_ids) - np.arange(0, len(token_ids), max_tokens), max_tokens
    )
    assignments = np.array(
        list(assign_by_cost(chunk_sizes.tolist(), n_tokens.tolist(), crossover_tokens))
    )

    # Sequences were started in document length order. Permute them so training does not follow it.
    permutation = np.random.default_rng(0).permutation(len(n_tokens))
    assignments[:, 0], n_tokens = (
        permutation[assignments[:, 0]],
        n_tokens[np.argsort(permutation)],
    )
    sequence, item, item_offset, length = assignments[
        np.argsort(assignments[:, 0], kind="stable")
    ].T
    doc = doc_indices[item]
    start = chunk_indices[item] * max_tokens + item_offset
    offset = sizes_to_offsets(length)[:-1] - sizes_to_offsets(n_tokens)[sequence]

    padding = np.where(n_tokens & (n_tokens - 1), max_tokens - n_tokens, 0)
    bounds = sizes_to_offsets(n_tokens + padding)
    packed = np.full(bounds[-1], pad_id, ID_TYPE)
    for dst, src, count in zip(
        bounds[sequence] + offset, sizes_to_offsets(doc_sizes)[doc] + start, length
    ):
        packed[dst : dst + count] = token_ids[src : src + count]

    fields = [doc_ids.take(doc), start, length, doc_sizes[doc], offset]
    segments = pa.StructArray.from_arrays(fields, _SEGMENT_FIELDS)
    segment_offsets = sizes_to_offsets(np.bincount(sequence)).astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "padding": padding,
            "cost": np.bincount(sequence, _cost(length, crossover_tokens)),
            "ids": binary_array(packed, bounds),
            "pieces": pa.ListArray.from_arrays(segment_offsets, segments),
        }
    )
