"""Queries that apply the corpus operators to a dataset, as functions of (spark, data_dir).

A dataset is a directory containing `documents.parquet`, `labels.parquet`, `pages.parquet` and
`embeddings.parquet`. Large outputs, such as text and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from gaitkeeper.llm import (
    jaccard,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    token_files,
    toxicity,
    warc,
)
from gaitkeeper.llm.documents import text_bytes
from gaitkeeper.llm.tokens import resolve_vocabulary_path
from gaitkeeper.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from the dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE (end id 0) and pack them into 1,024-token sequences."""
    return packing.pack_sequences(
        docs, resolve_vocabulary_path("byte_bpe_50k.json"), end_id=0
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what 400-byte substring deduplication removes and retains in each document."""
    with_spans = repeats.find_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return with_spans.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(
            repeats.extract_bytes_outside_spans(text_bytes(), col("spans")), 256
        ).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files (end id 2), read them back, and summarize each one."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        docs, output_dir, resolve_vocabulary_path("word_bpe_49k.json"), end_id=2
    )
    tokenized_docs = token_files.read_tokens(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results, using high-quality documents as the target."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_likelihood_ratio(docs, read_trusted_ids(spark, data_dir))
    evaluated = quality.evaluate_quality(docs, model)
    return evaluated.select(
        "doc_id", *quality.QUALITY_METRICS, "base_failed", "kept", "quality_score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the output of `build_training_sequences`."""
    segments = packing.explode_segments(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    )
    digest = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of a `held_out` third from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
