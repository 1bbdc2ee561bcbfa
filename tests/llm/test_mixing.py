"""Tests for source mixing by Poisson replication: sampling, source shares and output order."""

import math
from collections import Counter
from itertools import count, pairwise, product

import pytest
from pyspark.sql.functions import col, lit, when

from gaitkeeper.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import row_multiset, frame


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'nine char' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(mean, probability):
        for k in count():
            probability -= (
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
            )
            if probability < 0:
                return k

    cases = list(
        product(
            [0, 1e-9, 0.3, 1, 7.5, 25, 900, 40_000], [1e-6, 0.2, 0.5, 0.9, 0.999_999]
        )
    )
    df = frame(spark, "mean double, p double", cases)
    result_df = df.withColumn("k", mixing.poisson_quantile(col("mean"), col("p")))
    assert row_multiset(result_df) == row_multiset(
        (*case, expected_quantile(*case)) for case in cases
    )


def test_source_counts_match_target_shares(corpus):
    mixed_df = mixing.mix_sources(
        corpus, {"web": 5, "books": 3, None: 2, "absent": 9}, epochs=2
    )
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"web": 10_000, "books": 6_000, None: 4_000}, rel=0.05
    )


def test_default_shares_are_proportional_to_sqrt_of_size(corpus):
    shares = dict(
        mixing.compute_sampling_rates(corpus).select("source", "share").collect()
    )
    assert shares["books"] == pytest.approx(3 * shares[None])
    assert sum(shares.values()) == pytest.approx(1)


def test_excludes_sources_without_weight(corpus):
    assert row_multiset(
        mixing.mix_sources(corpus, {"web": 1}).select("source").distinct()
    ) == {("web",): 1}
    assert mixing.mix_sources(corpus, {}).isEmpty()


def test_order_is_random_and_depends_only_on_seed(corpus):
    def collect_order(docs, seed):
        return [
            (row.doc_id, row.copy)
            for row in mixing.mix_sources(docs, seed=seed).collect()
        ]

    order = collect_order(corpus, 0)
    assert order == collect_order(corpus.repartition(5), 0) != collect_order(corpus, 1)
    assert sum(a < b for a, b in pairwise(order)) / len(order) == pytest.approx(
        0.5, abs=0.02
    )
    counts = Counter(doc_id for doc_id, _ in order)
    assert sorted(order) == [
        (doc_id, n) for doc_id in sorted(counts) for n in range(counts[doc_id])
    ]


def test_upsamples_single_document_to_half_of_output(corpus):
    docs = corpus.withColumn(
        "source", when(col("doc_id") == 0, "tiny").otherwise("rest")
    )
    upsampled_df = mixing.mix_sources(docs, {"tiny": 1, "rest": 1}).filter(
        "source = 'tiny'"
    )
    copies = sorted(row.copy for row in upsampled_df.collect())
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        5_000, rel=0.05
    )


def test_samples_edge_case_rows_and_preserves_schema(shuffling_spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        (None, "x"),
        (50, "y"),
        (50, "y"),
    ]
    docs = documents(shuffling_spark, rows).withColumn(
        "source", lit(None).cast("string")
    )
    docs = with_clashing_columns(docs)
    mixed_df = mixing.mix_sources(docs, epochs=12, numbered=False)
    assert mixed_df.dtypes == docs.dtypes
    counts = row_multiset(mixed_df.select("doc_id", "text"))
    assert set(counts) == set(rows) and counts[50, "y"] % 2 == 0
    assert dict(mixing.mix_sources(docs).dtypes)["copy"] == "bigint"


def test_empty_input_returns_no_rows(corpus):
    assert mixing.mix_sources(corpus.limit(0)).collect() == []


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(corpus, {"web": -1})


def test_query_samples_about_one_epoch_of_unmodified_rows(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    mixed = row_multiset(queries.source_mix(spark, sample_dir).select(docs.columns))
    assert set(mixed) <= set(row_multiset(docs)) and mixed.total() == pytest.approx(
        docs.count(), rel=0.1
    )
