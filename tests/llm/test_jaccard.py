"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from gaitkeeper.llm import jaccard, queries, sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_table, row_multiset, executed_plan, run_duckdb


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def expected_groups(rows, size, threshold):
    shingle_sets = [shingle_set(text, size) for _, text in rows]
    groups, min_similarity = list(range(len(rows))), Fraction(str(threshold))
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        if a and groups[m] != groups[n] and len(a & b) >= min_similarity * len(a | b):
            groups = [groups[m] if group == groups[n] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups)
            if other_group == group
        ]
        yield doc_id, len(shingles), min(
            (n for n in ids if n is not None), default=None
        )


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.6), (2, 1.0)]
)
def test_clusters_match_brute_force(spark, size, threshold):
    rng = random.Random(size)
    texts = [generate_prose(rng, rng.choice([4, 12, 40, 150])) for _ in range(25)]
    for _ in range(200):
        texts.append(mutate_text(rng, rng.choice(texts) + " end", rng.randint(0, 3)))
    rows = [
        *enumerate(
            texts
            + EDGE_CASE_TEXTS
            + ["TWO\tWORDS", "É", "é", generate_prose(rng, 30_000)]
        )
    ]
    rows += [
        rows[3],
        (3, generate_prose(rng, 50)),
        (None, texts[7]),
        (None, generate_prose(rng, 50)),
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, rows), size, threshold
    )
    assert row_multiset(clusters_df) == row_multiset(
        expected_groups(rows, size, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, num_words) for num_words in (20, 60, 200, 2_000)]
    for _ in range(150):
        texts.append(mutate_text(rng, rng.choice(texts), rng.randint(0, 4)))
    canonical_ids, expected = {}, []
    for n, text in enumerate(texts):
        if (
            canonical_id := canonical_ids.setdefault(frozenset(shingle_set(text, 5)), n)
        ) != n:
            expected.append((canonical_id, n, 1.0))
    for a, b in combinations(canonical_ids, 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            expected.append(
                (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
            )
    docs = documents(spark, [*texts, None, "", (None, texts[0]), (0, texts[0])])
    assert row_multiset(jaccard.find_similar_pairs(docs)) == row_multiset(expected)


def test_threshold_is_inclusive_and_clustering_is_transitive(shuffling_spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [make_text("a", n) for n in (100, 90, 81)] + [
        make_text("b", n) for n in (100, 89)
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        documents(shuffling_spark, texts), 1, 0.9
    )
    assert [row.component_id for row in sorted(clusters_df.collect())] == [
        0,
        0,
        0,
        3,
        4,
    ]


def test_large_cluster_avoids_all_pairs_verification(spark):
    rng = random.Random(0)
    original = generate_prose(rng, 200)
    texts = [original] * 300 + [
        mutate_text(rng, original, 1 + n % 8) for n in range(600)
    ]
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with mock.patch.object(jaccard, "_verified", verify_spy):
        clusters_df = jaccard.cluster_near_duplicates(documents(spark, texts))
    assert row_multiset(clusters_df) == row_multiset(
        expected_groups(list(enumerate(texts)), 5, 0.8)
    )
    assert sum(pair_counts) < 10 * 600


def test_adaptive_prefix_extends_only_with_low_cost_shingles(spark):
    def unique_shingles(node):
        return list(range(1_000 * node, 1_000 * node + 8))

    rare = list(range(-50, -8))
    common = list(range(-200, -161))
    rows = [(node, unique_shingles(node) + rare) for node in (1, 2)]
    rows += [(node, unique_shingles(node) + [-1, -2, -3] + common) for node in (3, 4)]
    rows += [
        (node, unique_shingles(node) + unique_shingles(-node)[:3] + common)
        for node in range(5, 100)
    ]
    df = spark.createDataFrame(rows, "node long, shingles array<long>")
    postings_df = jaccard.adaptive_prefixes(
        df.selectExpr("*", "50L AS size"), Fraction(4, 5)
    )
    counts_df = postings_df.filter("node IN (1, 3)").groupBy("node", "matches").count()
    # A fourth posting costs one extra read for node 1, but 96 for node 3.
    assert row_multiset(counts_df) == row_multiset([(1, 2, 4), (3, 1, 3)])


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rng = random.Random(0)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 200)
    rows = [
        (9, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (5, other_text),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (6, None), (7, None)]))
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [rows[1], rows[4], (6, None), (7, None)]
    )


def test_deduplication_shuffles_rows_once(shuffling_spark):
    docs = documents(shuffling_spark, ["one text", "another text", "one text"])
    plan = executed_plan(jaccard.drop_near_duplicates(docs))
    # One shuffle for the candidate duplicate rows and one for the keys to drop.
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_table(actual, run_duckdb(sample_dir, sql.NEAR_DUPLICATE_GROUPS))
