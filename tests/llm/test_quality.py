"""Tests for base quality metrics against a reference, and the likelihood ratio against labels."""

import random
from collections import Counter

import pytest

from gaitkeeper.llm import quality, queries, sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    row_multiset,
    executed_plan,
    frame,
    run_duckdb,
)

NEUTRAL_MODEL = quality.LikelihoodRatio((0,))


def expected_metrics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    dup_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 2 * len(dup_positions) > len(words)
    symbols, dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        dup_lines,
        len(dup_positions),
        failed,
        not failed,
    )


def ids(spark, values):
    return frame(spark, "doc_id bigint", zip(values))


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(unique_words[:n]) for n in (49, 50)),
        *(" ".join(unique_words[:n] + unique_words[:25]) for n in (74, 75)),
        *(
            "a a a",
            "a a a a",
            "ab c d a bc d",
            "x\n\nx\r\n \nx\n \n<#|>",
            "spam " * 100_000,
        ),
        *("".join(rng.choices("ab& \n\t", k=rng.randint(0, 300))) for _ in range(100)),
        generate_prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, texts[9])]
    scored_df = quality.evaluate_quality(
        with_clashing_columns(documents(spark, rows)), NEUTRAL_MODEL
    )
    metrics_df = scored_df.select(
        "doc_id", *quality.QUALITY_METRICS, "base_failed", "kept"
    )
    assert row_multiset(metrics_df) == row_multiset(
        (n, *expected_metrics(text)) for n, text in rows
    )


def test_filter_keeps_unlabelled_prose_and_drops_noise_that_passes_base_rules(spark):
    rng = random.Random(0)
    # Synthetic low-quality text: ordinary words, each followed by noise.
    noisy_texts = [
        generate_prose(rng, 150).replace(" ", noise)
        for noise in ("!! ", " | ", "### ") * 5
    ]
    docs = with_clashing_columns(
        documents(spark, [generate_prose(rng, 150) for _ in range(100)] + noisy_texts)
    )
    model = quality.fit_likelihood_ratio(
        docs, ids(spark, [None, 0, *range(60)]), max_trusted=30
    )
    filtered_df = quality.filter_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert row_multiset(filtered_df.select("doc_id", "kept")) == row_multiset(
        (n, "theirs") for n in range(100)
    )


def test_score_is_mean_log_likelihood_ratio(spark):
    docs = documents(spark, ["good", "bad bad", "", None])
    model = quality.fit_likelihood_ratio(docs, ids(spark, [0]))
    scores = [
        row.quality_score
        for row in sorted(quality.evaluate_quality(docs, model).collect())
    ]
    # One trusted n-gram of four and a prior of ten give ratios 11 / 10.25, 10 / 10.5, 10 / 10.25.
    assert scores == pytest.approx(
        [0.070618, (2 * -0.048790 - 0.024693) / 3, 0, 0], abs=1e-6
    )


def test_all_ratios_are_one_without_trusted_text_or_documents(spark):
    for texts in (["some text"], []):
        model = quality.fit_likelihood_ratio(documents(spark, texts), ids(spark, []))
        assert set(model.log_ratios) == {0}
    assert quality.evaluate_quality(documents(spark, []), model).collect() == []


def test_query_matches_reference_sql_and_labels_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    base_metrics = result_df.drop("kept", "quality_score").toArrow()
    assert_same_table(base_metrics, run_duckdb(sample_dir, sql.BASE_QUALITY_METRICS))
    labelled_df = result_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy_df = labelled_df.where("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.98
    plan = executed_plan(result_df)
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
