"""Tests for the toxicity model on held-out documents. All insults and group names are fictional."""

import random
import zlib
from itertools import combinations, product

import numpy as np
import pytest

from gaitkeeper.llm import queries, toxicity
from gaitkeeper.llm.factorization import FactorizationMachine
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import frame


def labels(spark, rows):
    return frame(spark, "doc_id bigint, toxic int", rows)


def score_texts(spark, model, texts):
    scored_df = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, texts)), model
    )
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(*(rng.normal(0, 0.5, size) for size in (1, 6, (6, 3))))
    active_features = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(active_features, 2)
    )
    logits = model.bias + [0, model.weights[active_features].sum() + interaction_sum]
    actual = model.probabilities(np.ones(4, int), np.array(active_features), 2)
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_interactions_that_linear_model_misses(spark):
    # Each word is toxic only when it co-occurs with one specific group name.
    rng = random.Random(0)
    toxic_pairs = {("grubby", "zorbians"), ("shifty", "quillites")}
    word_pairs = (
        list(product(["grubby", "shifty", ""], ["zorbians", "quillites", ""])) * 100
    )
    texts = [f"{word} {generate_prose(rng, 20)} {group}" for word, group in word_pairs]
    is_toxic = np.array([pair in toxic_pairs for pair in word_pairs])
    labels_df = labels(spark, enumerate(is_toxic[:720].astype(int).tolist()))

    def evaluate_accuracy(**options):
        model = toxicity.fit_toxicity(documents(spark, texts), labels_df, **options)
        return np.mean(
            (score_texts(spark, model, texts[720:]) >= queries.TOXICITY_THRESHOLD)
            == is_toxic[720:]
        )

    assert evaluate_accuracy() == 1 and evaluate_accuracy(factors=0) < 0.9


def test_detects_rare_insults_without_dedicated_features(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("bcdfgxyzaeiou", k=9)) for _ in range(100)]
    texts = [f"{generate_prose(rng, 5)} {word}" for word in words * 5]
    labels_df = labels(spark, [(n, n % 2) for n in range(len(texts))])
    scores = score_texts(
        spark, toxicity.fit_toxicity(documents(spark, texts), labels_df), words
    )
    assert scores[1::2].min() >= queries.TOXICITY_THRESHOLD and scores[::2].max() < 0.3


def test_learns_word_pairs_when_single_words_are_uninformative(spark):
    # Every word is equally frequent in toxic and non-toxic texts.
    rng = random.Random(0)
    toxic_pairs = {("grubby", "zorbians"), ("shifty", "quillites")}
    word_pairs = list(product(["grubby", "shifty"], ["zorbians", "quillites"])) * 225
    texts = [f"{word} {generate_prose(rng, 20)} {group}" for word, group in word_pairs]
    is_toxic = np.array([pair in toxic_pairs for pair in word_pairs])
    labels_df = labels(spark, enumerate(is_toxic[:720].astype(int).tolist()))
    scores = score_texts(
        spark, toxicity.fit_toxicity(documents(spark, texts), labels_df), texts[720:]
    )
    assert np.mean((scores >= queries.TOXICITY_THRESHOLD) == is_toxic[720:]) > 0.9


def test_scores_full_text_case_insensitively_and_handles_edge_cases(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, 30) + " grubbish" * (n % 5 == 0) for n in range(300)]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (1, None), (None, "x")])
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (999, 1),
    ]
    model = toxicity.fit_toxicity(docs, labels(spark, label_rows), max_examples=250)

    long_text = generate_prose(rng, 50_000)
    assert (
        score_texts(spark, model, [f"{long_text} “GRUBBISH”!", "grubbishly"]).min()
        > 0.7
    )
    clean_scores = score_texts(
        spark, model, [*enumerate([*EDGE_CASE_TEXTS, long_text]), (0, None), (None, "")]
    )
    assert (
        len(clean_scores) == len(EDGE_CASE_TEXTS) + 3
        and 0 <= clean_scores.min() <= clean_scores.max() < 0.3
    )


def test_scores_half_without_labels_and_fits_single_class_labels(spark):
    docs = documents(spark, ["some text"] * 20)
    assert score_texts(
        spark, toxicity.fit_toxicity(docs, labels(spark, [])), ["text"]
    ) == [0.5]
    model = toxicity.fit_toxicity(docs, labels(spark, [(n, 0) for n in range(20)]))
    assert (
        score_texts(spark, model, ["text"]) < 0.1
        and len(score_texts(spark, model, [])) == 0
    )


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    holdout_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in holdout_rows])
        > 0.93
    )

    flipped_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.read_table(spark, sample_dir, "documents")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == scored_rows
    )
