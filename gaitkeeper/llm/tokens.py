"""Batch tokenization using a vocabulary file from the `tokenizers` library.

Most words in a corpus are repeats. Texts are therefore split into pieces at boundaries that the
tokenizer never merges across. Token ids are cached per piece, and only cache misses are tokenized.
"""

from __future__ import annotations

import functools
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaitkeeper.llm.arrays import binary_array, flatten_binary, sizes_to_offsets

ID_TYPE = np.dtype("<u4")
REMEMBERED_PIECES = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 1_000

_IS_SPACE = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,"))
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# Synthetic text with every kind of split point, to check that splitting is safe for a vocabulary.
_PROBE_TEXT = "In the end, it's   well.\n\nSee example.com,and so on... café 12\n  of the U.S. x.\n"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding special tokens, and without truncation or padding.

    Word-based vocabularies produce the same ids piece by piece as for the full text. If a probe
    text shows that the ids differ, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_pieces = True
        piecewise_ids, _ = self.encode(pa.array([_PROBE_TEXT.encode()]), end_id=0)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_pieces = piecewise_ids[:-1].tolist() == expected_ids

    @property
    def largest_id(self) -> int:
        """The largest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, appending `end_id` to each; return concatenated ids and offsets."""
        data, offsets = flatten_binary(texts)
        is_split = (
            _find_safe_split_points(data)
            if self._by_pieces
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = binary_array(data, split_points).dictionary_encode()
        encoded = pa.array(
            self._look_up(pieces.dictionary.to_pylist()), pa.large_binary()
        )
        ids, piece_offsets = flatten_binary(encoded.take(pieces.indices))
        bounds = (
            piece_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize
        )
        return np.insert(ids.view(ID_TYPE), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            batch_indices = cache_misses[start : start + _PIECES_PER_CALL]
            for i, ids in zip(
                batch_indices, self._tokenize([pieces[i] for i in batch_indices])
            ):
                encoded[i] = ids
                if len(pieces[i]) <= _MAX_CACHED_PIECE_LENGTH:
                    self._known[pieces[i]] = ids
        if len(self._known) > REMEMBERED_PIECES:
            # Evict the newest entries, since frequent words tend to be cached first.
            while len(self._known) > REMEMBERED_PIECES * 3 // 4:
                self._known.popitem()
        return encoded

    def _tokenize(self, pieces: list[bytes]) -> list[bytes]:
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return [
            ids[a:b]
            for a, b in pairwise((sizes_to_offsets(counts) * ID_TYPE.itemsize).tolist())
        ]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return Encoder(path)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag offsets between a visible character and a space or newline, or a letter and `.`/`,`."""
    ends_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onward are never whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_visible[:-1] & _IS_SPACE[data[1:]]
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_split[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_split
