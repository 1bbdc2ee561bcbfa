"""Tests that the Bloom filter has no false negatives and that disabling it does not change results."""

import random

import pytest

from gaitkeeper.llm import jaccard, repeats, sieve
from tests.llm.corpora import documents, generate_prose
from tests.support import row_multiset, executed_plan


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(sieve.MAX_WORDS, 90), (125, 450)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    shuffling_spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    candidates_df, unmatched_df = sieve.split_by_membership(
        shuffling_spark.range(10_000), shuffling_spark.range(1_000), "id"
    )
    candidates = row_multiset(candidates_df)
    unmatched = row_multiset(unmatched_df)
    assert candidates + unmatched == row_multiset((n,) for n in range(10_000))
    assert min(unmatched) >= (1_000,) and len(candidates) <= 1_000 + most_others
    assert "ENSURE_REQUIREMENTS" not in executed_plan(candidates_df)


def test_empty_key_set_matches_no_rows(spark):
    assert [
        df.count()
        for df in sieve.split_by_membership(spark.range(5), spark.range(0), "id")
    ] == [0, 5]


def test_drops_near_duplicates_when_bloom_filter_key_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_KEYS", 0)
    rng = random.Random(0)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 200)
    docs = documents(spark, [text, text, other_text, (2, other_text), None])
    assert row_multiset(jaccard.drop_near_duplicates(docs)) == row_multiset(
        [(0, text), (2, other_text), (4, None)]
    )


def test_removes_duplicate_spans_when_bloom_filter_key_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_KEYS", 0)
    passage = generate_prose(random.Random(0), 200)
    docs = documents(spark, [f"A{passage}B", f"C{passage}D", "alone", None])
    assert row_multiset(repeats.remove_duplicate_spans(docs)) == row_multiset(
        enumerate(["AB", "CD", "alone", None])
    )
