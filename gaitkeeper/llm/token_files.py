"""Tokenized corpus storage in checksummed Zstandard frames, with random access by document.

Decompressed and concatenated in filename order, the files form one stream of little-endian token
ids: 16-bit if the vocabulary fits, otherwise 32-bit. Alongside the bundle index, the folder holds
`files/`, a table of each file's start offset in that stream, and `format.json`, written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from gaitkeeper.llm.arrays import split_text_batches
from gaitkeeper.llm.bundles import (
    FILE_BYTES,
    FRAME_BYTES,
    IndexEntry,
    read_index,
    read_records,
    write_bundles,
)
from gaitkeeper.llm.documents import doc_id, text_bytes
from gaitkeeper.llm.tokens import ID_TYPE, encoder
from gaitkeeper.operators.joins import join_many_to_one, get_shuffle_partitions
from gaitkeeper.sources import files
from gaitkeeper.tasks import Batches


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    *,
    frame_bytes: int = FRAME_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new folder in `doc_id` order.

    `vocabulary_path` must point to a `tokenizers` file on every node. Null or empty text produces
    only `end_id`. Null document ids sort first, and rows with the same id are ordered by a hash of
    their text. Rows are not deduplicated.
    """
    spark = docs.sparkSession
    storage_dtype = (
        "<u2" if max(encoder(vocabulary_path).largest_id, end_id) < 1 << 16 else "<u4"
    )

    def encode(batches: Batches) -> Iterator[tuple[tuple[int | None], bytes]]:
        for batch in split_text_batches(batches):
            ids, offsets = encoder(vocabulary_path).encode(batch["text"], end_id)
            ids = ids.astype(storage_dtype)
            for document_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                yield (document_id,), ids[start:end].tobytes()

    # Duplicate rows are interchangeable; the source partition id lets the range shuffle split them.
    df = docs.select(
        doc_id(), text_bytes().alias("text"), spark_partition_id().alias("part")
    )
    sort_keys = ["doc_id", xxhash64("text"), "part"]
    df = df.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_bundles(
        df, encode, "doc_id long", folder, ".tokens.zst", frame_bytes, file_bytes
    )

    file_sizes = (
        read_index(spark, folder).groupBy("file").agg(F.sum("length").alias("size"))
    )
    running_total = F.sum("size").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    )
    file_sizes.select(
        "file", (running_total - col("size")).alias("base")
    ).write.parquet(f"{folder}/files")
    metadata = {
        "id_type": storage_dtype,
        "end_id": end_id,
        "vocabulary": Path(vocabulary_path).name,
    }
    files.write_json_document(spark, f"{folder}/format.json", metadata)


def read_tokens(
    spark: SparkSession, folder: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered to the `doc_id` values in `lookup_keys`.

    `start` is the document's token offset in the corpus, and `n_tokens` includes the end token.
    `ids` holds the token ids as little-endian 32-bit integers. A corrupt frame raises an error.
    """
    metadata = files.read_json_document(spark, f"{folder}/format.json")
    if metadata is None:
        raise FileNotFoundError(f"{folder} holds no finished token files")
    storage_dtype = np.dtype(metadata["id_type"])

    def decode(entry: IndexEntry, record: bytes) -> tuple:
        ids = np.frombuffer(record, storage_dtype)
        start = (entry["base"] + entry["position"]) // storage_dtype.itemsize
        return entry["doc_id"], start, len(ids), ids.astype(ID_TYPE).tobytes()

    file_offsets = spark.read.parquet(f"{folder}/files")
    entries = join_many_to_one(
        read_index(spark, folder, lookup_keys), file_offsets, "file"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return read_records(entries, folder, decode, schema)
