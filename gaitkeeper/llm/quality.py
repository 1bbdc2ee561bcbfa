"""Quality filtering by heuristics and similarity to trusted text, using only Spark SQL functions.

Words, punctuation runs and their bigrams are hashed into buckets. One multinomial over the buckets
is fitted to the trusted documents and another to the raw corpus. A document's score is its
trusted-to-corpus log-likelihood ratio per n-gram (Xie et al., "Data selection for language
models via importance resampling", 2023). Typical text scores near zero; text dominated by n-grams
that occur in the corpus but not in trusted text scores well below zero.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gaitkeeper.llm.documents import (
    wrap_rows,
    doc_id,
    sample_by_hash,
    let,
    index_range,
    unwrap_rows,
    text_or_empty,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MIN_SCORE = -0.15

BUCKETS = 10_000
MAX_TRUSTED = 100_000
SMOOTHING_COUNT = 10

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
# Prime multiplier used to derive a bigram's bucket from the buckets of its two tokens.
_BIGRAM_HASH_MULTIPLIER = 1_046_527
# Log ratios are fixed-point millionths, so sums are exact and results match across machines.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of trusted-text probability to corpus probability."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams in nats, or 0 if it has none."""
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<long>")

        def mean_log_ratio(ngrams: Column) -> Column:
            total = aggregate(
                ngrams, lit(0).cast("long"), lambda acc, bucket: acc + lookup[bucket]
            )
            return total / greatest(size(ngrams), lit(1)) / _UNITS_PER_NAT

        return let(_hash_ngrams(text, len(self.log_ratios)), mean_log_ratio)


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
) -> LikelihoodRatio:
    """Fit the model by counting n-grams in the corpus and its trusted subset in a single scan.

    The target is the documents whose `doc_id` is in `trusted`, sampled by hash to at most
    `max_trusted` ids; null and duplicate ids are ignored. Corpus counts are scaled to the target's
    total, and `SMOOTHING_COUNT` is added to both so that sparse buckets have little influence.
    Without trusted text, every ratio is 1.
    """
    target_ids = sample_by_hash(
        trusted.select(doc_id()).dropna().distinct(), max_trusted
    )
    flagged_docs = docs.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast(target_ids.withColumn("is_trusted", lit(True))), "doc_id", "left"
    )
    ngrams = flagged_docs.select(
        "is_trusted", explode(_hash_ngrams(col("text"), buckets))
    )
    counts = ngrams.groupBy("col").agg(count("is_trusted"), count("*")).collect()

    scale = sum(row[1] for row in counts) / max(sum(row[2] for row in counts), 1)
    log_ratios = [0] * buckets
    for bucket, target_count, corpus_count in counts:
        ratio = (target_count + SMOOTHING_COUNT) / (
            corpus_count * scale + SMOOTHING_COUNT
        )
        log_ratios[bucket] = round(math.log(ratio) * _UNITS_PER_NAT)
    return LikelihoodRatio(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the `QUALITY_METRICS`, `base_failed`, `kept` and `quality_score` columns.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    `SYMBOLS`, and `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts words covered by any `REPEAT_WINDOW`-word window that recurs in the text.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null text) or more
    than `MAX_REPEAT_PERCENT` percent repeated words. Otherwise it is kept if it scores at least
    `min_score`. The result depends only on the text, so duplicate rows get the same result.
    """
    text = col("text")
    metrics = struct(
        _compute_quality_metrics(text).alias("measures"),
        model.score(text).alias("quality_score"),
    )
    # The generator blocks predicate pushdown, so later filters do not recompute these expressions.
    scored = wrap_rows(docs, text=text_or_empty()).select("row", inline(array(metrics)))
    scored = scored.select("row", "measures.*", "quality_score")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("quality_score") >= min_score),
    }
    return unwrap_rows(
        scored.withColumns(flags), *QUALITY_METRICS, *flags, "quality_score"
    )


def filter_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    return unwrap_rows(
        evaluate_quality(
            wrap_rows(docs, text=text_or_empty()), model, min_score
        ).filter("kept")
    )


def _hash_ngrams(text: Column, buckets: int) -> Column:
    def append_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, size(unigrams))
        bigrams = transform(
            next_tokens,
            lambda token, i: (unigrams[i] * _BIGRAM_HASH_MULTIPLIER + token) % buckets,
        )
        return concat(unigrams, bigrams)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return let(transform(tokens, lambda token: crc32(token) % buckets), append_bigrams)


def _compute_quality_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(f"[{SYMBOLS}]")),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            let(_find_repeated_window_starts(words), _count_covered_words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _find_repeated_window_starts(words: Column) -> Column:
    """Return the sorted start indices of repeated word windows. An index may appear twice.

    Each window is encoded as one integer, with its hash in the high bits and its start in the low
    bits. Sorting these keys makes equal windows adjacent in O(n log n), however repetitive the text
    is. Words are compared only for adjacent windows with the same hash.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start], *(words[start + i] for i in range(1, REPEAT_WINDOW))]

    def find_duplicates(sorted_keys: Column, index_mask: Column) -> Column:
        def match_previous(current_key: Column, i: Column) -> Column:
            a, b = (
                (key.bitwiseOR(index_mask) - key).cast("int")
                for key in (current_key, sorted_keys[i])
            )
            same_hash = current_key.bitwiseOR(index_mask) == sorted_keys[i].bitwiseOR(
                index_mask
            )
            return when(
                same_hash & (array(get_window(a)) == array(get_window(b))), array(a, b)
            )

        start_pairs = transform(
            F.slice(sorted_keys, 2, size(sorted_keys)), match_previous
        )
        return sort_array(flatten(array_compact(start_pairs)))

    def sort_and_match(index_mask: Column) -> Column:
        starts = index_range(size(words) - REPEAT_WINDOW + 1)
        keys = transform(
            starts,
            lambda start: xxhash64(*get_window(start)).bitwiseOR(index_mask) - start,
        )
        return let(
            sort_array(keys),
            lambda sorted_keys: find_duplicates(sorted_keys, index_mask),
        )

    return let(F.pow(2, ceil(log2(size(words) + 1))).cast("long") - 1, sort_and_match)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, x: acc + x)
