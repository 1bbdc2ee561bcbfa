"""Tests for duplicate span removal against brute-force sliding-window counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaitkeeper.llm import queries, repeats
from gaitkeeper.llm.arrays import flatten_binary
from gaitkeeper.llm.deep_shallow import SHALLOW_BYTES, sort_suffixes
from gaitkeeper.llm.stretches import WindowShape, split_into_segments
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset


def expected_spans(texts, length):
    texts = [(text or "").encode() for text in texts]
    offsets_by_text = [range(len(text) - length + 1) for text in texts]
    counts = Counter(
        hash(text[n : n + length])
        for text, offsets in zip(texts, offsets_by_text)
        for n in offsets
    )
    for text, offsets in zip(texts, offsets_by_text):
        spans = []
        for n in offsets:
            if counts[hash(text[n : n + length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= n else n
                spans.append((start, n + length))
        yield tuple(spans)


def assert_spans_match(spark, rows, length, **options):
    actual = repeats.find_duplicate_spans(
        documents(spark, rows), length, **options
    ).collect()
    expected = zip(rows, expected_spans([text for _, text in rows], length))
    assert row_multiset(
        (row[:2], tuple(map(tuple, row.spans))) for row in actual
    ) == row_multiset(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(
                [b"", b"x" * (SHALLOW_BYTES - 1), b"x" * 3 * SHALLOW_BYTES]
            ),
            st.lists(st.sampled_from([0, 120, 255]), max_size=6).map(bytes),
        ).map(b"".join)
    )
)
def test_deep_shallow_sort_matches_builtin_sort(strings):
    order, lcp = sort_suffixes(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[n] for n in order] == sorted(strings)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(p)) for p in pairwise(sorted(strings))
    ]


@pytest.mark.parametrize(
    ("length", "bucket_size"), [(1, 50), (12, 1_024), (12, 3), (30, 4)]
)
def test_spans_are_exact_for_two_letter_alphabet(spark, length, bucket_size):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randint(0, 90))) for _ in range(60)
    ]
    assert_spans_match(
        spark, list(enumerate(texts + EDGE_CASE_TEXTS)), length, bucket_size=bucket_size
    )


def test_spans_are_exact_for_boundaries_overlaps_and_edge_case_rows(shuffling_spark):
    rng = random.Random(0)
    below_min, at_min, repeated_text, split_text = (
        "".join(rng.choices("xyz", k=n)) for n in (399, 400, 450, 600)
    )
    duplicate_text = generate_prose(rng, 100)
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for delimiter in "<>"
            for passage in (below_min, at_min)
        ),
        f"{repeated_text} {generate_prose(rng, 30_000)} {repeated_text}",
        *(split_text[:300], split_text[300:], split_text),
        *("a" * 400, "b" * 401, "c" * 200_000, "start " + "tick tock " * 500 + "end"),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_prose(rng, 100)),
        (None, repeated_text),
    ]
    assert_spans_match(shuffling_spark, rows, 400)


def test_spans_are_exact_for_frequent_passage_with_small_buckets(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 110)
    line = generate_prose(rng, 45)
    texts = [
        f"{generate_prose(rng, 40)} {shared[rng.randint(0, 9) :]} {generate_prose(rng, 40)}"
        for shared in [passage, line] * 100
    ]
    assert_spans_match(spark, list(enumerate(texts)), 400, bucket_size=16)


def test_periodic_text_produces_few_segments():
    batches = split_into_segments(
        *flatten_binary(pa.array([b"ab" * 500_000])), WindowShape.of_length(400)
    )
    assert sum(map(len, batches)) < 200


def test_span_removal_preserves_other_columns_and_utf8_boundaries(spark):
    # In UTF-8, the characters after the digits share their first byte, and those before their last.
    texts = ["1é0123456789é!", "2©0123456789è?", None, "untouched", "0123456789"]
    docs = with_clashing_columns(documents(spark, texts))
    deduped_df = repeats.remove_duplicate_spans(docs, min_bytes=10)
    assert deduped_df.dtypes == docs.dtypes
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["1!", "2?", None, "untouched", ""]
    assert {row.spans for row in rows} == {"theirs"}


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_duplicate_spans(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = []
    for doc, spans in zip(docs, expected_spans([doc.text for doc in docs], 400)):
        data = np.frombuffer(doc.text.encode(), np.uint8)
        keep_mask = np.ones(len(data), bool)
        for start, end in spans:
            keep_mask[start:end] = False
        num_spans = sum(not keep for keep, _ in groupby(keep_mask.tolist()))
        digest = hashlib.sha256(data[keep_mask]).hexdigest()
        expected.append((doc.doc_id, len(data), (~keep_mask).sum(), num_spans, digest))
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == row_multiset(
        expected
    )
