"""Prefilter join inputs to avoid shuffling texts that have no matching key.

Join keys are added to a blocked Bloom filter, where each key sets a few bits of one 64-bit word.
The filter is a table of at most `MAX_WORDS` rows, so it can be broadcast even when the keys cannot.
If the keys would saturate it, it is skipped and all rows are shuffled. There are no false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from gaitkeeper.sources.scratch import materialize

MAX_WORDS = 1 << 20
# At this load, the filter has a 3% false positive rate.
MAX_KEYS = 8 * MAX_WORDS

_KEYS_PER_WORD = 2
_BITS_PER_KEY = 4


def flag_candidates(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Add `is_listed`, true for every row whose `key` is in `lookup_keys` and any false positives.

    `lookup_keys` must be materialized, with one row per key. Keys must not be null.
    """
    if (count := lookup_keys.count()) <= MAX_KEYS:
        return _probe_bloom_filter(rows, lookup_keys, key, count)
    flags = lookup_keys.select(key, lit(True).alias("is_listed"))
    return rows.join(flags, key, "left").fillna({"is_listed": False})


def split_by_membership(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for `key` in `lookup_keys`.

    `lookup_keys` must be materialized. Each output rescans `rows`, unless the filter is skipped
    and the first output contains every row.
    """
    if (count := lookup_keys.count()) > MAX_KEYS:
        return rows, rows.filter(lit(False))
    probed = _probe_bloom_filter(rows, lookup_keys, key, count)
    is_listed = col("is_listed")
    return probed.filter(is_listed).drop("is_listed"), probed.filter(~is_listed).drop(
        "is_listed"
    )


def _probe_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame, key: str, count: int
) -> DataFrame:
    key_hash = xxhash64(key)

    def get_bit_mask(index: int) -> Column:
        bit_position = (
            shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    n_words = min(count // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(get_bit_mask, range(_BITS_PER_KEY)))
    bloom_filter = materialize(
        lookup_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_listed = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn("is_listed", is_listed).drop(*bloom_filter.columns)
