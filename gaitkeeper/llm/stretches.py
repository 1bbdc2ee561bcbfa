"""Minimizer-based text segmentation for co-locating and detecting duplicate windows.

A *window* is a string of `length` bytes. Its *minimizer* is a shorter substring at one of `reach`
offsets, selected by the window's content alone. Identical windows therefore have the same minimizer
at the same offset. Adjacent windows usually share a minimizer; together they form a *segment*, the
bytes that they cover. A segment's `lead` is the offset of the minimizer within it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gaitkeeper.llm.arrays import duplicate_mask, splitmix64, find_true_runs
from gaitkeeper.llm.deep_shallow import sort_suffixes

NARROWING_FACTOR = 8
_WINDOWS_IN_CACHE = 1 << 16
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


@dataclass(frozen=True)
class WindowShape:
    """The window length and the number of candidate minimizer offsets (`reach`)."""

    length: int
    reach: int

    @classmethod
    def of_length(cls, length: int) -> WindowShape:
        """Size minimizers at over a third of a window, for few chance matches but long segments."""
        return cls(length, max(1, length * 16 // 25))

    @property
    def core(self) -> int:
        """The minimizer length in bytes."""
        return self.length - self.reach + 1

    def narrowed(self) -> WindowShape:
        """Return a shape of the same length with longer minimizers, which fewer segments share."""
        return WindowShape(self.length, max(1, self.reach // NARROWING_FACTOR))

    def key(self, text: bytes, offset: int) -> int:
        """Hash the minimizer at `offset`. Collisions add work but do not affect results."""
        return xxhash.xxh3_64_intdigest(text[offset : offset + self.core]) >> 1


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, shape: WindowShape
) -> Iterator[pa.Table]:
    """Split concatenated texts into segments, yielding (row, start, windows, lead, key) tables.

    Periodic text would produce one segment per period. Only the first in a run of identical
    segments is kept, and one entry with a null key marks all windows in the run as duplicates.
    """
    text = data.tobytes()
    boundaries = np.concatenate((offsets, offsets - shape.length + 1))
    for base in range(0, len(data) - shape.length + 1, _WINDOWS_IN_CACHE):
        minimizers = _find_minimizer_positions(
            data[base : base + _WINDOWS_IN_CACHE + shape.length - 1], shape
        )
        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(minimizers))]
            - base
        ] = True
        pos = np.flatnonzero(is_start)
        row = np.searchsorted(offsets, base + pos, side="right") - 1
        candidates = np.stack(
            (
                row,
                base + pos,
                np.diff(pos, append=len(minimizers)),
                minimizers[pos] - pos,
            )
        )
        row, start, windows, lead = candidates[
            :, base + pos + shape.length <= offsets[row + 1]
        ]

        key = np.array(
            [shape.key(text, offset) for offset in (start + lead).tolist()], np.int64
        )
        end, is_repeat = start + windows + shape.length - 1, np.zeros(len(key), bool)
        for i in np.flatnonzero((key[1:] == key[:-1]) & (row[1:] == row[:-1])).tolist():
            is_repeat[i + 1] = (
                text[start[i] : end[i]] == text[start[i + 1] : end[i + 1]]
            )

        start = start - offsets[row]
        segments = pa.table(
            {"row": row, "start": start, "windows": windows, "lead": lead, "key": key}
        )
        first, last = (edge - 1 for edge in find_true_runs(is_repeat))
        run_windows = start[last] + windows[last] - start[first]
        runs = pa.table(
            {"row": row[first], "start": start[first], "windows": run_windows}
        )
        yield pa.concat_tables(
            [segments.filter(~is_repeat), runs], promote_options="default"
        )


def _find_minimizer_positions(data: np.ndarray, shape: WindowShape) -> np.ndarray:
    """Return each window's minimizer position: the lowest-hash candidate, leftmost on ties."""
    hashes = _BYTE_HASHES[data]
    for shift in _iter_doubling_shifts(shape.core):
        hashes = hashes[:-shift] * np.uint32(0x9E3779B3 + 4 * shift) + hashes[shift:]
    ranks = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _iter_doubling_shifts(shape.reach):
        ranks = np.minimum(ranks[:-shift], ranks[shift:])
    return ranks.astype(np.uint32)


def _iter_doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from one element to `width` elements."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def find_duplicate_windows(
    segments: Sequence[bytes], leads: Sequence[int], shape: WindowShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs of windows that also occur in another segment, as (segment, first, count).

    Builds two sparse suffix arrays: a forward one over the text starting at each minimizer, and a
    backward one over the reversed text before it. Windows starting n bytes before their minimizers
    are equal if and only if they share n bytes backward and the rest forward, so a pair of longest
    common prefix (LCP) intervals, one per array, identifies them.
    """
    forward_order, forward_lcp = sort_suffixes(
        [segment[lead:] for segment, lead in zip(segments, leads)]
    )
    backward_order, backward_lcp = sort_suffixes(
        [segment[:lead][::-1] for segment, lead in zip(segments, leads)]
    )
    backward_rank = np.argsort(backward_order)[forward_order]

    # Column 0 stays false to separate the segments; windows are ordered left to right.
    window_mask = np.zeros((len(segments), shape.reach + 1), bool)
    for prefix_length in range(shape.reach):
        forward_interval = np.cumsum(forward_lcp < shape.length - prefix_length)
        backward_interval = np.cumsum(backward_lcp < prefix_length)[backward_rank]
        is_duplicate = duplicate_mask(
            forward_interval * (len(segments) + 1) + backward_interval
        )
        window_mask[forward_order[is_duplicate], shape.reach - prefix_length] = True

    starts, ends = find_true_runs(window_mask.ravel())
    segment_idx, column = np.divmod(starts, shape.reach + 1)
    return (
        segment_idx,
        np.asarray(leads)[segment_idx] - (shape.reach - column),
        ends - starts,
    )


def split_segment(
    segment: bytes, lead: int, narrow_shape: WindowShape
) -> Iterator[tuple[int, int, bytes]]:
    """Split a segment using `narrow_shape`, yielding (first window, lead, bytes) for each part."""
    first = 0
    n_windows = len(segment) - narrow_shape.length + 1
    while first < n_windows:
        part_lead = (lead - first) % narrow_shape.reach
        yield first, part_lead, segment[first : first + part_lead + narrow_shape.length]
        first += part_lead + 1
