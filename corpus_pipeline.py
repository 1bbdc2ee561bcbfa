"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where `docs` is the full output of the previous stage and
`sf_dir` is the dataset directory. All stages except the last preserve the document columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gaitkeeper.llm import jaccard, mixing, packing, quality, repeats
from gaitkeeper.llm.queries import (
    read_table,
    build_training_sequences,
    read_trusted_ids,
)
from gaitkeeper.session import start_session
from gaitkeeper.sources.files import require_path_absent
from gaitkeeper.sources.scratch import materialize_result, materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the base quality rules and a model fitted on the trusted documents."""
    model = quality.fit_likelihood_ratio(docs, read_trusted_ids(spark, sf_dir))
    return quality.filter_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes (about 30 words) and recompute `n_chars`.

    Documents whose resulting text is empty or null are dropped.
    """
    deduped = repeats.remove_duplicate_spans(docs, min_bytes=200)
    return deduped.withColumn("n_chars", length("text").cast("long")).filter(
        col("n_chars") > 0
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(docs, numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per segment, with its IDs."""
    return packing.explode_segments(build_training_sequences(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing intermediate results as Parquet."""
    *preprocessing_stages, (_, pack) = STAGES

    def preprocess() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for index, (_, stage) in enumerate(preprocessing_stages):
            docs = stage(spark, materialize(docs) if index else docs, sf_dir)
        return docs

    return pack(spark, materialize_result(spark, preprocess), sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the packed segments as Parquet, and clean up temporary files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = start_session()
    require_path_absent(spark, args.output)
    with workspace(spark):
        run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
