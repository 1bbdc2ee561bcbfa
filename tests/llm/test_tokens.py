"""Tests that piecewise encoding and token files match the reference tokenizer run on full texts."""

import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gaitkeeper.llm import queries, token_files, tokens
from gaitkeeper.llm.tokens import resolve_vocabulary_path
from tests.llm.corpora import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    documents,
    reference_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset, frame

FRAGMENTS = [
    *"aZ9 \n\t\r.,!'éİΣ漢😀\u0301\u00a0\u0085\u2028\u3000\x1c",
    "'s",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 2
    )
    return [token_ids[start:end].tobytes() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    expected = [reference_token_ids(name, text, 2) for text in texts]
    assert (
        encode_texts(tokens.encoder(resolve_vocabulary_path(name)), texts) == expected
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 20)
    encoder = tokens.Encoder(resolve_vocabulary_path(BYTE_VOCABULARY))
    text = generate_prose(random.Random(0), 5_000)
    for _ in range(2):
        assert encode_texts(encoder, [text]) == [
            reference_token_ids(BYTE_VOCABULARY, text, 2)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    text = "First, this.\nThen that."
    expected = np.array([*tokenizer.encode(text).ids, 2], "<u4").tobytes()
    assert encode_texts(tokens.Encoder(str(tmp_path / "spaced.json")), [text]) == [
        expected
    ]


@pytest.mark.parametrize(("end_id", "stored_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_form_one_stream_ordered_by_doc_id(
    spark, tmp_path, end_id, stored_type
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 50_000),
        *(generate_prose(rng, 40) for _ in range(200)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs = with_clashing_columns(documents(spark, rows[::-1]))
    output_dir = tmp_path / "tokens"
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY)
    token_files.write_tokens(
        docs, str(output_dir), vocabulary_path, end_id, frame_bytes=500, file_bytes=900
    )

    token_ids = [reference_token_ids(WORD_VOCABULARY, text, end_id) for _, text in rows]
    token_counts = [len(token_bytes) // 4 for token_bytes in token_ids]
    expected = zip(
        (row[0] for row in rows),
        accumulate(token_counts, initial=0),
        token_counts,
        token_ids,
    )
    assert row_multiset(
        token_files.read_tokens(spark, str(output_dir))
    ) == row_multiset(expected)
    stream = b"".join(
        zstandard.open(path).read() for path in sorted((output_dir / "data").iterdir())
    )
    assert np.frombuffer(stream, stored_type).astype("<u4").tobytes() == b"".join(
        token_ids
    )


def test_reads_only_frames_of_requested_documents(spark, tmp_path):
    docs = documents(spark, [f"text number {n}" for n in range(400)])
    output_dir = str(tmp_path / "t")
    token_files.write_tokens(
        docs, output_dir, resolve_vocabulary_path(WORD_VOCABULARY), 2, frame_bytes=100
    )
    # Deliberately corrupt the first frame of every file.
    for path in (tmp_path / "t/data").iterdir():
        path.write_bytes(bytes(20) + path.read_bytes()[20:])
    requested_ids_df = frame(spark, "doc_id bigint", [(399,), (1_000,)])
    (row,) = token_files.read_tokens(spark, output_dir, requested_ids_df).collect()
    assert row.ids == reference_token_ids(WORD_VOCABULARY, "text number 399", 2)
    with pytest.raises(Exception, match="frame 0"):
        token_files.read_tokens(spark, output_dir).collect()


def test_incomplete_output_raises_and_empty_input_returns_no_rows(spark, tmp_path):
    output_dir = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        token_files.read_tokens(spark, output_dir)
    token_files.write_tokens(
        documents(spark, []), output_dir, resolve_vocabulary_path(WORD_VOCABULARY), 2
    )
    assert token_files.read_tokens(spark, output_dir).collect() == []


def test_stored_tokens_query_matches_reference_tokenizer(spark, sample_dir):
    docs = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    token_ids = [reference_token_ids(WORD_VOCABULARY, doc.text, 2) for doc in docs]
    token_counts = [len(token_bytes) // 4 for token_bytes in token_ids]
    offsets = accumulate(token_counts, initial=0)
    expected = zip(
        (doc.doc_id for doc in docs), offsets, token_counts, map(zlib.crc32, token_ids)
    )
    assert row_multiset(queries.stored_tokens(spark, sample_dir)) == row_multiset(
        expected
    )
