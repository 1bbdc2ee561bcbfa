"""Toxicity scoring with a factorization machine over hashed terms.

Whether a word is abusive often depends on context. A linear model cannot capture that an insult
matters more alongside the name of a group; a factorization machine's pairwise interactions can.

Spark hashes and counts the terms in the labelled documents and selects the most discriminative.
Each selected term gets its own feature; the rest share a fixed number of hash buckets, so none is
dropped. The model is fitted on a bounded sample and then scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    lower,
    try_divide,
    zeroifnull,
)

from gaitkeeper.llm.arrays import (
    binary_array,
    flatten_binary,
    sizes_to_offsets,
    split_text_batches,
)
from gaitkeeper.llm.documents import doc_id, sample_by_hash, text_or_empty
from gaitkeeper.llm.factorization import (
    NUM_FACTORS,
    FactorizationMachine,
    fit_factorization_machine,
)
from gaitkeeper.llm.words import build_term_sets
from gaitkeeper.sources.scratch import materialize, passing_steps
from gaitkeeper.tasks import Batches, map_batches

MAX_EXAMPLES = 50_000
MAX_TERMS = 1_024
FALLBACK_BUCKETS = 4_096
# Critical value at p = 0.001 for the G-test of independence between a term and the label.
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features are the sorted term hashes, then fallback buckets."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    min_g_statistic: float = MIN_G_STATISTIC,
    factors: int = NUM_FACTORS,
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_examples` documents, sampled by id hash.

    `labels` has `doc_id` and `toxic` (0 or 1); rows with a null in either are ignored. An id with
    conflicting labels is treated as toxic, and an id with several texts yields one example. The top
    `max_terms` terms by G statistic that reach `min_g_statistic` each get a feature. The rest, such
    as rare insults and words that matter only in interactions, share hash buckets.
    With no labels, every score is 0.5.
    """
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    labelled_docs = _lowercase_text(docs).join(broadcast(sampled_labels), "doc_id")

    def hash_terms(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            hashes, offsets = build_term_sets(batch["text"])
            term_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)
            yield batch.drop_columns("text").append_column("terms", term_lists)

    with passing_steps(docs.sparkSession):
        schema = "doc_id long, toxic boolean, terms array<int>"
        examples = materialize(map_batches(labelled_docs, hash_terms, schema))
        terms = _select_informative_terms(examples, max_terms, min_g_statistic)
        sample = _featurize_examples(examples, terms).toArrow().sort_by("doc_id")

    data, _ = flatten_binary(sample["features"].combine_chunks())
    n_features = len(terms) + FALLBACK_BUCKETS
    toxic = sample["toxic"].to_numpy()
    packed_features = data.reshape(len(toxic), -(-n_features // 8))
    machine = fit_factorization_machine(
        packed_features, toxic, n_features, factors, FALLBACK_BUCKETS
    )
    return ToxicityModel(terms, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

    Scores depend only on the text. Null and empty texts score the same as any text with no words.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            matrix = _build_feature_matrix(*build_term_sets(batch["text"]), model.terms)
            row_idx, feature_idx = np.divmod(np.flatnonzero(matrix), matrix.shape[1])
            scores = model.machine.probabilities(row_idx, feature_idx, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_batches(
        _lowercase_text(docs), score_batches, "doc_id long, score double"
    )


def _lowercase_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), lower(text_or_empty()).cast("binary").alias("text"))


def _select_informative_terms(
    examples: DataFrame, max_terms: int, min_g_statistic: float
) -> np.ndarray:
    count_exprs = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    total_toxic, total_clean = map(lit, examples.agg(*count_exprs).first())
    term_counts = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )

    toxic, clean = col("toxic"), col("clean")
    split_loglik = _log_likelihood(toxic, clean) + _log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    scored_terms = term_counts.withColumn(
        "evidence", 2 * (split_loglik - _log_likelihood(total_toxic, total_clean))
    )
    significant_terms = scored_terms.filter(F.round("evidence", 6) >= min_g_statistic)
    top_terms = significant_terms.orderBy(desc("evidence"), "term").limit(max_terms)
    return np.array(sorted(row.term for row in top_terms.collect()), np.int32)


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the label counts under their empirical distribution."""
    toxic_loglik, clean_loglik = (
        n * log(try_divide(n, toxic + clean)) for n in (toxic, clean)
    )
    return zeroifnull(toxic_loglik) + zeroifnull(clean_loglik)


def _featurize_examples(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return one row per id with a feature bitmap whose size is independent of text length."""

    def pack_features(batches: Batches) -> Batches:
        for batch in batches:
            offsets = sizes_to_offsets(batch["terms"].value_lengths().to_numpy())
            matrix = _build_feature_matrix(
                batch["terms"].flatten().to_numpy(), offsets, terms
            )
            bits = np.packbits(matrix, axis=1)
            packed = binary_array(
                bits.ravel(), sizes_to_offsets(np.full(len(batch), bits.shape[1]))
            )
            yield batch.drop_columns("terms").append_column("features", packed)

    featurized = map_batches(
        examples, pack_features, "doc_id long, toxic boolean, features binary"
    )
    return featurized.groupBy("doc_id", "toxic").agg(
        F.max("features").alias("features")
    )


def _build_feature_matrix(
    hashes: np.ndarray, offsets: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Build a multi-hot row per text, marking its selected terms and its other terms' buckets."""
    term_idx = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    feature_idx = np.where(
        term_idx < 0, len(terms) + hashes % FALLBACK_BUCKETS, term_idx
    )
    matrix = np.zeros((len(offsets) - 1, len(terms) + FALLBACK_BUCKETS), bool)
    matrix[np.repeat(np.arange(len(matrix)), np.diff(offsets)), feature_idx] = True
    return matrix
