"""Small test corpora. All text is synthetic."""

import functools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from gaitkeeper.llm.tokens import resolve_vocabulary_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "nul\x00 inside, no-break\u00a0space and line\u2028separator",
    "émoji 😀😀 and 漢字 cafe\u0301.",
    "it's <|endoftext|> here.\n\n\n  Next,line...  \n",
]
# Column names that the operators use internally.
CLASHING_NAMES = (
    "row doc key size spans copy copies draw rate part piece partition kept score n_words ids col "
    "owner shared payload content page stored length shard block file folder match is_trusted"
).split()


def generate_prose(rng: random.Random, words: int) -> str:
    """Generate sentences of synthetic words mixed with a few stop words."""
    syllables = ["ka", "lo", "mi", "ten", "su", "ré", "bo", "na", "vi", "dor"]

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return "".join(random_word() + separator for separator in separators).strip()


def documents(spark, rows, num_partitions=3):
    """Build a (doc_id, text) DataFrame from pairs, or from texts using their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions, "doc_id")


def with_clashing_columns(df):
    """Add columns that collide with internal names, plus a map column whose name needs escaping."""
    extra_columns = [
        lit("theirs").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("a.b `c`"))


def reference_token_ids(vocabulary, text, eos_id):
    """Tokenize the whole text, append the EOS ID and return little-endian uint32 bytes."""
    ids = _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


@functools.cache
def _tokenizer(vocabulary):
    return Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
