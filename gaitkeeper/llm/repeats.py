"""Exact deduplication of long substrings using a distributed sparse suffix array.

1. Split each text into segments (see `stretches`) and count the hashes of their cores.
2. Fetch the bytes only for segments whose core recurs, and shuffle them to that core's bucket.
   There, deep-shallow sorting orders the suffixes, and common prefixes identify duplicate windows.
3. Sort oversized buckets in parts. Each part emits one representative per distinct segment, split
   into narrower segments with longer cores, and step 2 runs again on those. A core grows at most to
   the full window, at which point each part emits one representative, so the loop always terminates.

Hashes only select candidates for comparison. Every duplicate is verified against the actual bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaitkeeper.llm.arrays import flatten_binary, split_text_batches
from gaitkeeper.llm.documents import (
    DOC_KEY_TYPE,
    wrap_rows,
    doc_key,
    let,
    text_bytes,
    unwrap_rows,
)
from gaitkeeper.llm.sieve import split_by_membership
from gaitkeeper.llm.stretches import (
    WindowShape,
    split_into_segments,
    find_duplicate_windows,
    split_segment,
)
from gaitkeeper.operators.frames import union_all
from gaitkeeper.operators.joins import join_many_to_one
from gaitkeeper.sources.scratch import (
    materialize_result,
    materialize_results,
    materialize,
)
from gaitkeeper.tasks import Batches, map_batches

MIN_BYTES = 400
BUCKET_SIZE = 1_024

# A row with a null key is a run of known duplicate windows rather than a segment.
_SEGMENT_SCHEMA = f"doc {DOC_KEY_TYPE}, start long, windows long, lead long, key long"


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add a `spans` column with the sorted, maximal byte ranges [start, end) to remove.

    A byte of the UTF-8 text is in a span if it is covered by a substring of length `min_bytes` that
    also occurs at another position in any document, including overlapping positions. All
    occurrences are marked, even the first. Substrings never cross document boundaries.

    Null and short texts have no spans. Each row is a separate document regardless of its id, so
    identical rows count as duplicates of each other. `bucket_size` is the number of segments with
    the same core that are sorted together; it does not affect the result.
    """
    if min_bytes < 1 or bucket_size < 2:
        raise ValueError("min_bytes must be at least 1 and bucket_size at least 2")
    shape = WindowShape.of_length(min_bytes)
    texts = docs.select(doc_key().alias("doc"), text_bytes().alias("text"))
    spans = materialize_result(
        docs.sparkSession,
        lambda: _merge(_find_duplicate_runs(texts, shape, bucket_size), shape),
    )
    candidates, unmatched = split_by_membership(
        wrap_rows(docs, doc=doc_key()), spans, "doc"
    )
    with_spans = candidates.join(spans, "doc", "left").select("row", "spans")
    with_spans = with_spans.union(unmatched.select("row", lit(None)))
    return unwrap_rows(
        with_spans.withColumn("spans", coalesce("spans", array())), "spans"
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`; other columns are unchanged.

    Partially covered characters are removed entirely so the text remains valid UTF-8. Null text
    stays null, and fully duplicated text becomes empty.
    """
    with_spans = find_duplicate_spans(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text")), min_bytes
    )
    remaining_text = extract_bytes_outside_spans(
        text_bytes(), col("spans"), whole_characters=True
    ).cast("string")
    text = when(size("spans") > 0, remaining_text).otherwise(col("text"))
    return unwrap_rows(
        with_spans.select(col("row").withField("text", text).alias("row"))
    )


def extract_bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of the binary `text` column that fall outside `spans`."""

    def strip_spans(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            return (
                _find_char_boundary(data, offset, step) if whole_characters else offset
            )

        starts = array_prepend(
            transform(spans, lambda span: align_offset(span["end"], 1)), 0
        )
        ends = transform(spans, lambda span: align_offset(span["start"], -1))
        parts = zip_with(
            starts,
            array_append(ends, length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return let(text, strip_spans)


def _find_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest offset in direction `step` that is not at a UTF-8 continuation byte."""

    def boundary_or_null(offset: Column) -> Column:
        return when(~substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset)

    return coalesce(
        *(boundary_or_null(position + step * distance) for distance in range(4)),
        position,
    )


def _find_duplicate_runs(
    texts: DataFrame, shape: WindowShape, bucket_size: int
) -> DataFrame:
    """Return runs (doc, start, windows) that together cover every duplicate window."""
    is_segment = col("key").isNotNull()

    def scan_segments() -> list[DataFrame]:
        metadata = materialize(
            map_batches(
                texts, partial(_extract_segment_metadata, shape=shape), _SEGMENT_SCHEMA
            )
        )
        candidates_by_doc = _select_candidate_segments(
            metadata.filter(is_segment), bucket_size
        ).groupBy("doc")
        fields = struct("start", "windows", "lead", "key", "parts")
        return [
            metadata.filter(~is_segment),
            candidates_by_doc.agg(collect_set(fields).alias("wanted")),
        ]

    periodic_runs, candidates = materialize_results(texts.sparkSession, scan_segments)
    results = [periodic_runs]
    segments = _attach_segment_bytes(candidates, texts, shape)
    while True:
        results.append(materialize(_sort_buckets(segments, shape, bucket_size)))
        representatives, shape = results[-1].filter(is_segment), shape.narrowed()
        if representatives.isEmpty():
            break
        segments = _select_candidate_segments(representatives, bucket_size)
    return union_all(
        df.filter(~is_segment).select("doc", "start", "windows") for df in results
    )


def _extract_segment_metadata(batches: Batches, shape: WindowShape) -> Batches:
    for batch in split_text_batches(batches):
        if tables := list(split_into_segments(*flatten_binary(batch["text"]), shape)):
            segments = pa.concat_tables(tables).combine_chunks()
            yield from segments.set_column(
                0, "doc", batch["doc"].take(segments["row"])
            ).to_batches()


def _select_candidate_segments(segments: DataFrame, bucket_size: int) -> DataFrame:
    """Keep segments with a duplicate `key`, adding the number of `parts` to sort that key in."""
    counts = segments.groupBy("key").count().filter(col("count") > 1)
    buckets = counts.select("key", ceil(col("count") / bucket_size).alias("parts"))
    return join_many_to_one(segments, materialize(buckets), "key")


def _attach_segment_bytes(
    candidates: DataFrame, texts: DataFrame, shape: WindowShape
) -> DataFrame:
    """Fetch each segment's bytes. Each required text is shuffled once, with its segment list."""

    def extract_segments(text: Column) -> Column:
        def with_body(segment: Column) -> Column:
            body = substring(
                text, segment["start"] + 1, segment["windows"] + shape.length - 1
            )
            return segment.withField("body", body)

        return transform("wanted", with_body)

    candidate_texts, _ = split_by_membership(texts, candidates, "doc")
    return candidate_texts.join(candidates, "doc").select(
        "doc", inline(let(col("text"), extract_segments))
    )


def _sort_buckets(
    segments: DataFrame, shape: WindowShape, bucket_size: int
) -> DataFrame:
    def sort_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_bucket(batches, bucket_size):
            schema = batch.drop_columns("parts").schema
            yield _find_duplicate_runs_in_batch(batch, shape, schema)
            yield _select_representative_segments(
                batch.filter(batch["parts"].to_numpy() > 1), shape.narrowed(), schema
            )

    # Include the partition id in the salt so that even segments of identical rows are spread out.
    salt = pmod(xxhash64("doc", "start", spark_partition_id()), "parts")
    salted = segments.withColumn("part", salt).repartition("key", "part")
    sorted_segments = salted.sortWithinPartitions("key")
    columns = ["doc", "start", "windows", "lead", "key", "body", "parts"]
    return map_batches(
        sorted_segments.select(columns),
        sort_partition,
        f"{_SEGMENT_SCHEMA}, body binary",
    )


def _rebatch_by_bucket(batches: Batches, bucket_size: int) -> Batches:
    """Rebatch key-sorted rows so that only oversized buckets are split across batches."""
    pending = []
    for incoming in batches:
        batch = pa.concat_batches([*pending, incoming])
        keys = batch["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        split_index = (
            last_key_start if len(keys) - last_key_start <= bucket_size else len(keys)
        )
        pending = [batch[split_index:]]
        if split_index:
            yield batch[:split_index]
    yield from filter(len, pending)


def _find_duplicate_runs_in_batch(
    batch: pa.RecordBatch, shape: WindowShape, schema: pa.Schema
) -> pa.RecordBatch:
    bodies = batch["body"].to_pylist()
    leads = batch["lead"].to_pylist()
    segment_indices, first_windows, counts = find_duplicate_windows(
        bodies, leads, shape
    )
    run_columns = [
        batch["doc"].take(segment_indices),
        batch["start"].to_numpy()[segment_indices] + first_windows,
        counts,
    ]
    null_columns = [
        pa.nulls(len(segment_indices), dtype)
        for dtype in schema.types[len(run_columns) :]
    ]
    return pa.record_batch(run_columns + null_columns, schema)


def _select_representative_segments(
    batch: pa.RecordBatch, narrowed_shape: WindowShape, schema: pa.Schema
) -> pa.RecordBatch:
    """Split into narrower segments and deduplicate. Dropped copies are already known duplicates."""
    distinct = {}
    columns = (batch[name].to_pylist() for name in ("start", "lead", "body"))
    for row, (start, lead, body) in enumerate(zip(*columns)):
        for offset, sub_lead, sub_body in split_segment(body, lead, narrowed_shape):
            distinct.setdefault((sub_lead, sub_body), (row, start + offset))
    representatives = {
        "doc": batch["doc"].take(
            np.array([row for row, _ in distinct.values()], np.int64)
        ),
        "start": [start for _, start in distinct.values()],
        "windows": [len(body) - narrowed_shape.length + 1 for _, body in distinct],
        "lead": [lead for lead, _ in distinct],
        "key": [narrowed_shape.key(body, lead) for lead, body in distinct],
        "body": [body for _, body in distinct],
    }
    return pa.RecordBatch.from_pydict(representatives, schema)


def _merge(runs: DataFrame, shape: WindowShape) -> DataFrame:
    """Merge the byte ranges covered by each document's window runs into disjoint `spans`.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    start = col("start").cast("int")
    end = (col("start") + col("windows") + shape.length - 1).cast("int")
    ranges = runs.select("doc", start.alias("start"), end.alias("end")).distinct()
    endpoints = ranges.groupBy("doc").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    span_starts = F.filter(
        "starts", lambda offset, i: (i == 0) | (offset > get("ends", i - 1))
    )
    span_ends = F.filter(
        "ends", lambda offset, i: coalesce(offset < get("starts", i + 1), lit(True))
    )
    spans = zip_with(
        span_starts, span_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return endpoints.select("doc", spans.alias("spans"))
