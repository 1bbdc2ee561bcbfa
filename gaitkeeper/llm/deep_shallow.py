"""Deep-shallow suffix sorting.

Multikey quicksort orders the strings by their first `SHALLOW_BYTES`. Groups that are still tied
tend to have long common prefixes, which quicksort would rescan at every level. Each group is sorted
with a blind trie, which stores only the positions where strings differ and needs just one string
comparison per insert (Manzini and Ferragina, "Engineering a lightweight suffix array construction
algorithm", 2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gaitkeeper.llm.arrays import ragged_indices

SHALLOW_BYTES = 32


class _TrieNode(NamedTuple):
    """A trie node whose strings first differ at `depth`. A leaf lists indices of equal strings."""

    depth: int
    children: dict[bytes, _TrieNode | list[int]]


def sort_suffixes(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix indices in byte order, and the longest common prefix (LCP) array."""
    order, tied_ranges = _multikey_quicksort(suffixes)
    for start, end in tied_ranges:
        order[start:end] = _blind_trie_sort(suffixes, order[start:end])
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = [
        _common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
    ]
    return np.array(order, np.int64), lcp


def _multikey_quicksort(
    strings: Sequence[bytes],
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return the indices sorted by the first `SHALLOW_BYTES`, and the ranges that are still tied.

    Each key is eight bytes. Every iteration does a three-way partition of all active ranges around
    their pivots, and the partitions equal to the pivot advance to their next key.
    """
    keys_per_string = SHALLOW_BYTES // 8
    prefixes = np.array(strings, f"S{SHALLOW_BYTES}")
    keys = prefixes.view(">u8").astype(np.uint64).reshape(-1, keys_per_string)
    order, tied_ranges = np.arange(len(strings)), []
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        is_tied = (sizes > 1) & (depths == keys_per_string)
        tied_ranges += zip(starts[is_tied].tolist(), (starts + sizes)[is_tied].tolist())
        is_active = (sizes > 1) & ~is_tied
        if not is_active.any():
            return order.tolist(), tied_ranges
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        range_ids, offsets = ragged_indices(sizes)
        positions = starts[range_ids] + offsets
        current_keys = keys[order[positions], depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = (
            3 * range_ids + (current_keys >= pivots) + (current_keys > pivots)
        )
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        counts = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()


def _blind_trie_sort(strings: Sequence[bytes], indices: list[int]) -> list[int]:
    trie: dict[bytes, _TrieNode | list[int]] = {b"": indices[:1]}
    for index in indices[1:]:
        _insert(trie, strings, index)
    sorted_indices, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[symbol] for symbol in sorted(node.children, reverse=True)
            ]
        else:
            sorted_indices += node
    return sorted_indices


def _insert(
    trie: dict[bytes, _TrieNode | list[int]], strings: Sequence[bytes], index: int
) -> None:
    """Insert a string into the trie. Symbols are one-byte slices, so end-of-string sorts first."""
    string, node = strings[index], trie[b""]
    while isinstance(node, _TrieNode):
        child = node.children.get(string[node.depth : node.depth + 1])
        node = child or next(iter(node.children.values()))
    leaf_string = strings[node[0]]
    if leaf_string == string:
        node.append(index)
        return

    depth = _common_prefix_length(string, leaf_string)
    siblings = trie
    symbol = b""
    while isinstance(node := siblings[symbol], _TrieNode) and node.depth < depth:
        siblings = node.children
        symbol = string[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > depth:
        node = siblings[symbol] = _TrieNode(
            depth, {leaf_string[depth : depth + 1]: node}
        )
    node.children[string[depth : depth + 1]] = [index]


def _common_prefix_length(a: bytes, b: bytes) -> int:
    min_length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:min_length], "big") ^ int.from_bytes(
        b[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8
