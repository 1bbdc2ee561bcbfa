"""Vectorized hashing of words, terms and word shingles for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gaitkeeper.llm.arrays import (
    deduplicate_segments,
    flatten_binary,
    sizes_to_offsets,
    ragged_indices,
    splitmix64,
    find_true_runs,
)

STEM_BYTES = range(4, 9)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = [bytes([code]) for code in range(256)]
_LOWER_CASE = np.frombuffer(b"".join(_BYTES).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not byte.isspace() for byte in _BYTES])
_IS_TERM_BYTE = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `size`-word shingles, and per-text offsets.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `size`
    words produces one shingle containing all of them; a text with no words produces none.
    """
    data, offsets = flatten_binary(texts)
    starts, ends, word_offsets = _find_byte_runs(_IS_WORD_BYTE[data], offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text's words so that a short text's shingle cannot extend into the next text.
    padded_offsets = sizes_to_offsets(word_counts + size - 1)
    word_hashes = np.zeros(padded_offsets[-1] + size, np.uint64)
    text_idx, position = ragged_indices(word_counts)
    word_hashes[padded_offsets[text_idx] + position] = _hash_slices(
        _LOWER_CASE[data], starts, ends
    )

    hashes = word_hashes[:-size]
    for shift in range(1, size):
        hashes = hashes * _HASH_STEP + word_hashes[shift : shift - size]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    text_idx, position = ragged_indices(shingle_counts)
    return deduplicate_segments(
        splitmix64(hashes[padded_offsets[text_idx] + position]),
        sizes_to_offsets(shingle_counts),
    )


def build_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit hashes of each text's terms, and per-text offsets.

    Terms are alphanumeric runs plus their four- to eight-byte prefixes, which act as stems shared
    by a word's inflections.
    """
    data, offsets = flatten_binary(texts)
    term_mask = np.append(_IS_TERM_BYTE[data], [False, False])
    # In UTF-8, Latin-1 symbols start with C2; dashes, curly quotes and other symbols with E2.
    for first_byte, length in ((0xC2, 2), (0xE2, 3)):
        term_mask[np.flatnonzero(data == first_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, ends, word_offsets = _find_byte_runs(term_mask[:-2], offsets)
    prefixes = _sliding_uint64_view(data)[starts]
    stem_hashes = [
        splitmix64(_keep_first_bytes(prefixes, np.minimum(ends - starts, n)))
        for n in STEM_BYTES
    ]
    word_hashes = stem_hashes[-1].copy()
    is_long_word = ends - starts > STEM_BYTES[-1]
    word_hashes[is_long_word] = _hash_slices(
        data, starts[is_long_word], ends[is_long_word]
    )
    terms = np.stack(
        [*stem_hashes, word_hashes], axis=1, dtype=np.int32, casting="unsafe"
    )
    return deduplicate_segments(terms.ravel(), word_offsets * terms.shape[1])


def _find_byte_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and per-text offsets of true runs, split at text boundaries."""
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    run_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    separator_counts = np.repeat(np.arange(len(offsets) - 1), np.diff(run_offsets))
    return starts - separator_counts, ends - separator_counts, run_offsets


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice, in eight-byte chunks."""
    chunk_counts = (ends - starts + 7) // 8
    slice_idx, chunk_idx = ragged_indices(chunk_counts)
    chunk_starts = starts[slice_idx] + 8 * chunk_idx
    values = _keep_first_bytes(
        _sliding_uint64_view(data)[chunk_starts],
        np.minimum(ends[slice_idx] - chunk_starts, 8),
    )
    chunk_hashes = splitmix64(values + _HASH_STEP * (chunk_idx + 1).astype(np.uint64))
    sums = np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1])
    return splitmix64(sums + (ends - starts).astype(np.uint64))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=1)


def _keep_first_bytes(values: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    return values << (64 - 8 * byte_counts).astype(np.uint64)
