"""Tests for sequence packing: each token packed exactly once, low padding and balanced costs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaitkeeper.llm import packing, queries
from gaitkeeper.llm.tokens import resolve_vocabulary_path
from tests.llm.corpora import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset


def pack(docs, **options):
    return packing.pack_sequences(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY), 0, **options
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(lengths):
    capacities = [16] * -(-sum(lengths) // 16)
    assignments = list(packing.assign_by_cost(lengths, capacities, 8))
    costs, expected = [0.0] * len(capacities), []
    for item, length in sorted(enumerate(lengths), key=lambda pair: -pair[1]):
        if candidates := [
            (costs[n], n) for n, capacity in enumerate(capacities) if capacity >= length
        ]:
            _, sequence = min(candidates)
            expected.append((sequence, item, 0, length))
            capacities[sequence] -= length
            costs[sequence] += length + length * length / 8
    assert assignments[: len(expected)] == expected

    sequence_lengths = Counter()
    packed_lengths = Counter()
    for sequence, item, start, length in assignments:
        assert start == packed_lengths[item]
        sequence_lengths[sequence] += length
        packed_lengths[item] += length
    assert (
        packed_lengths == dict(enumerate(lengths))
        and max(sequence_lengths.values(), default=0) <= 16
    )


def test_costs_are_more_balanced_than_sequential_packing():
    rng = random.Random(0)
    lengths = [min(1 + int(rng.lognormvariate(4, 0.8)), 1_024) for _ in range(2_000)]
    num_sequences = -(-sum(lengths) // 1_024)
    assignments = np.array(
        list(packing.assign_by_cost(lengths, [1_024] * num_sequences, 512))
    )
    balanced_costs = np.bincount(assignments[:, 0], assignments[:, 3] ** 2)
    sequential_costs = np.bincount(np.cumsum(lengths) // 1_024, np.square(lengths))[:-1]
    assert (
        np.ptp(np.percentile(balanced_costs, [10, 80]))
        < np.ptp(np.percentile(sequential_costs, [10, 80])) / 2
    )


def test_documents_can_be_reconstructed_from_segments(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, n) for n in range(1, 120)),
    ]
    docs = with_clashing_columns(documents(spark, [*enumerate(texts), (None, "no id")]))
    sequences_df = pack(docs, max_tokens=100, pool_tokens=4_000)
    reconstructed = defaultdict(bytes)
    for segment in packing.explode_segments(sequences_df).orderBy("start").collect():
        assert 4 * segment.start == len(reconstructed[segment.doc_id])
        reconstructed[segment.doc_id] += segment.ids
    assert reconstructed == {
        n: reference_token_ids(BYTE_VOCABULARY, text, 0)
        for n, text, *_ in docs.collect()
    }

    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.padding for row in rows) < 0.02 * sum(row.n_tokens for row in rows)


@pytest.mark.parametrize(("rows", "padding"), [(3, 13), (4, 0), (16, 0)])
def test_packs_duplicate_rows_and_skips_padding_for_power_of_two_lengths(
    spark, rows, padding
):
    (sequence,) = pack(
        documents(spark, [(1, None)] * rows), max_tokens=16, pad_id=7
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [0] * rows + [7] * padding
    assert [segment.offset for segment in sequence.pieces] == list(range(rows))


def test_packing_is_independent_of_input_order(spark):
    rows = [(n, generate_prose(random.Random(n), 10 + n % 3)) for n in range(60)]
    forward_df, reversed_df = (
        pack(documents(spark, input_rows), max_tokens=64)
        for input_rows in (rows, rows[::-1])
    )
    assert row_multiset(packing.explode_segments(forward_df)) == row_multiset(
        packing.explode_segments(reversed_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])).collect() == []


def test_query_packs_every_token_once_without_gaps(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: reference_token_ids(BYTE_VOCABULARY, doc.text, 0) for doc in docs
    }
    segments = queries.packed_documents(spark, sample_dir).collect()
    packed_lengths = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_bytes = tokens_by_doc[segment.doc_id]
        assert (segment.start, 4 * segment.doc_tokens) == (
            packed_lengths[segment.doc_id],
            len(token_bytes),
        )
        packed_lengths[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            token_bytes[4 * segment.start : 4 * packed_lengths[segment.doc_id]]
        )
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert packed_lengths == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1_024 and len(sequence_lengths) == -(
        -packed_lengths.total() // 1_024
    )
