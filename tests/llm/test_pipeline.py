"""End-to-end tests for the five-stage corpus pipeline."""

import random
from collections import Counter

from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from gaitkeeper.sources.scratch import materialize
from tests.llm.corpora import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset, frame


def write_dataset(spark, output_dir, rows):
    docs = documents(spark, rows).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": when(col("doc_id") % 3 > 0, "web"),
            "n_chars": length("text").cast("long"),
        }
    )
    with_clashing_columns(docs).write.parquet(f"{output_dir}/documents.parquet")
    labels_df = frame(
        spark, "doc_id bigint, quality int", [(n, 1) for n in range(len(rows) // 2)]
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: generate_prose(rng, 150) for n in range(60)}
    passage = generate_prose(rng, 55)
    prefixes = {n: f"{generate_prose(rng, 100)} {n}" for n in (70, 71)}
    with_passage = {n: f"{text} {passage}" for n, text in prefixes.items()}
    duplicates = {80: clean[1], 81: clean[2] + " and more"}
    # The low-quality documents are synthetic.
    low_quality = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "buy now " * 90, clean[3].replace(" ", "$$$ ")], 90
        )
    )
    rows = [*(clean | with_passage | duplicates | low_quality).items(), (0, clean[0])]
    results = [write_dataset(spark, tmp_path, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduped, span_deduped, mixed = (
        row_multiset(result.select("doc_id", "text")) for result in results[1:-1]
    )
    assert filtered == row_multiset(row for row in rows if row[0] not in low_quality)
    assert deduped == row_multiset((clean | with_passage).items())
    assert span_deduped == row_multiset((clean | prefixes).items())
    assert results[3].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(span_deduped) and max(mixed.values()) > 1

    token_counts = Counter()
    for (doc_id, text), count in mixed.items():
        token_counts[doc_id] += (
            count * len(reference_token_ids(BYTE_VOCABULARY, text, 0)) // 4
        )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/packed"])
    for packed_df in (results[-1], spark.read.parquet(f"{tmp_path}/packed")):
        assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    long_text = generate_prose(random.Random(0), 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (20, long_text),
        (3, "one"),
    ]
    docs = write_dataset(spark, tmp_path, rows)
    filtered_df, deduped_df, span_deduped_df, mixed_df, packed_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert row_multiset(filtered_df.select("doc_id")) == {(20,): 1}
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(set(rows))
    assert row_multiset(span_deduped_df.select("doc_id", "text")) == row_multiset(
        row for row in rows if row[1]
    )
    assert set(row_multiset(mixed_df.select("doc_id", "text"))) <= set(rows)
    assert row_multiset(packed_df.filter("start = 0").select("doc_id")) == row_multiset(
        row[:1] for row in rows
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_dataset(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
