"""Build shingle sets, retaining them only for documents that may have a near duplicate.

This is the first stage of prefix filtering. In rarest-first order, shingles unique to a document
come first; a document whose entire prefix is unique has no candidate matches. Proving this needs
exact counts for only a slice of the hash range, and prunes most of a corpus. Documents that are not
pruned proceed to the join, so the slice size does not affect the result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from gaitkeeper.llm.arrays import (
    binary_array,
    duplicate_mask,
    sizes_to_offsets,
    ragged_indices,
    splitmix64,
    split_text_batches,
)
from gaitkeeper.llm.documents import (
    DOC_KEY_TYPE,
    doc_id,
    doc_key,
    text_bytes,
    text_or_empty,
)
from gaitkeeper.llm.sieve import flag_candidates
from gaitkeeper.llm.words import build_shingle_sets
from gaitkeeper.operators.joins import get_shuffle_partitions
from gaitkeeper.sources.scratch import materialize
from gaitkeeper.tasks import Batches, map_batches

# Hash slice size in prefix lengths: enough to prune a document if half its shingles are unique.
PREFIXES_PER_SLICE = 2
SIGNATURE_WORDS = 8
_BUCKETS_PER_TASK = 4
_PACKED_DTYPES = {
    "hashes": np.uint64,
    "owners": np.int64,
    "is_shared": np.bool_,
    "quotas": np.int64,
}


def build_candidate_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc` key and shingle set `size`, plus the set itself unless pruned.

    Candidates get `shingles`, their `digest`, and a `signature` in which each shingle flips one
    hashed bit. Shared shingle counts are summed across rows with the same id, and a Bloom filter
    selects texts without shuffling them. Both can add false positives but never drop a candidate.
    """
    owner = coalesce(doc_id(), xxhash64(text_or_empty())).alias("owner")
    texts = docs.select(owner, doc_key().alias("doc"), text_bytes().alias("text"))
    buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(docs)
    bucketed_shingles = map_batches(
        # Sort so that a retried task produces the same batches regardless of input row order.
        texts.sortWithinPartitions("owner", "doc").select("owner", "text"),
        partial(_partition_shingles, words=words, threshold=threshold, buckets=buckets),
        "bucket long, hashes binary, owners binary, is_shared binary, quotas binary",
    )
    counts = bucketed_shingles.groupBy("bucket").applyInArrow(
        _count_shared_shingles, "owner long, shared long, quota long"
    )
    flagged_owners = counts.groupBy("owner").agg(
        (F.sum("shared") >= F.min("quota")).alias("may_link")
    )
    candidate_owners = materialize(flagged_owners.filter("may_link").select("owner"))
    return map_batches(
        flag_candidates(texts, candidate_owners, "owner"),
        partial(_shingle_candidates, words=words),
        f"doc {DOC_KEY_TYPE}, size long, digest binary, "
        "shingles array<long>, signature array<long>",
    )


def _is_in_hash_slice(hashes: np.ndarray, threshold: Fraction) -> np.ndarray:
    slice_fraction = min(1, PREFIXES_PER_SLICE * max(1 - threshold, Fraction(1, 20)))
    return hashes <= np.uint64(int(slice_fraction * (2**64 - 1)))


def _compute_min_overlaps(
    in_slice: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum number of in-slice shingles each set must share to reach `threshold`."""
    max_unshared = (
        np.diff(offsets) * (1 - threshold).numerator // (1 - threshold).denominator
    )
    return np.diff(sizes_to_offsets(in_slice)[offsets]) - max_unshared


def _partition_shingles(
    batches: Batches, words: int, threshold: Fraction, buckets: int
) -> Batches:
    """Pack each batch's in-slice shingles into one row per hash bucket.

    Shingles duplicated within the batch are marked as shared. Only the first occurrence keeps its
    hash; the rest are salted so that very common shingles do not cause bucket skew.
    An extra row holds the (owner, minimum overlap) pairs in `quotas`.
    """
    for batch in batches:
        shingle_chunks, min_overlaps = [], []
        for chunk in split_text_batches([batch]):
            hashes, offsets = build_shingle_sets(chunk["text"], words)
            in_slice = _is_in_hash_slice(hashes, threshold)
            shingle_chunks.append(
                (
                    hashes[in_slice],
                    np.repeat(chunk["owner"], np.diff(offsets))[in_slice],
                )
            )
            min_overlaps.append(
                np.column_stack(
                    (
                        chunk["owner"],
                        _compute_min_overlaps(in_slice, offsets, threshold),
                    )
                )
            )
        hashes, owners = map(np.concatenate, zip(*shingle_chunks))

        is_shared = duplicate_mask(hashes)
        shared_indices = np.flatnonzero(is_shared)
        salt_indices = np.delete(
            shared_indices, np.unique(hashes[shared_indices], return_index=True)[1]
        )
        hashes[salt_indices] = splitmix64(
            hashes[salt_indices] + salt_indices.astype(np.uint64)
        )

        bucket = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        bucket_ids, sizes = np.unique(bucket, return_counts=True)
        packed = [
            binary_array(c[order], sizes_to_offsets(sizes))
            for c in (hashes, owners, is_shared)
        ]
        names = ["bucket", *_PACKED_DTYPES]
        min_overlaps = np.concatenate(min_overlaps)
        yield pa.record_batch(
            [bucket_ids.astype(np.int64), *packed, pa.repeat(b"", len(bucket_ids))],
            names,
        )
        overlap_row = [
            min_overlaps[0, 0] % buckets,
            b"",
            b"",
            b"",
            min_overlaps.tobytes(),
        ]
        yield pa.record_batch([[value] for value in overlap_row], names)


def _count_shared_shingles(bucket: pa.Table) -> pa.Table:
    hashes, owners, is_shared, min_overlaps = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    owners, shared_counts = np.unique(
        owners[is_shared | duplicate_mask(hashes)], return_counts=True
    )
    count_table = pa.table({"owner": owners, "shared": shared_counts})
    owners, min_overlaps = min_overlaps.reshape(-1, 2).T
    overlap_table = pa.table(
        {"owner": owners, "shared": np.zeros_like(min_overlaps), "quota": min_overlaps}
    )
    return pa.concat_tables([count_table, overlap_table], promote_options="default")


def _shingle_candidates(batches: Batches, words: int) -> Batches:
    for batch in split_text_batches(batches):
        hashes, offsets = build_shingle_sets(batch["text"], words)
        sizes = np.diff(offsets)
        candidate_mask = batch["is_listed"].to_numpy(zero_copy_only=False) & (sizes > 0)

        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) if is_candidate else None
            for is_candidate, (start, end) in zip(candidate_mask, pairwise(offsets))
        ]
        shingles = hashes[np.repeat(candidate_mask, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": _to_list_array(shingles, sizes * candidate_mask),
                "signature": _to_list_array(
                    _compute_signatures(shingles, sizes[candidate_mask]),
                    SIGNATURE_WORDS * candidate_mask,
                ),
            }
        )


def _compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    signatures = np.zeros(SIGNATURE_WORDS * len(sizes), np.int64)
    word_index, bit_index = np.divmod(shingles % (64 * SIGNATURE_WORDS), 64)
    np.bitwise_xor.at(
        signatures,
        SIGNATURE_WORDS * ragged_indices(sizes)[0] + word_index,
        1 << bit_index,
    )
    return signatures


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
