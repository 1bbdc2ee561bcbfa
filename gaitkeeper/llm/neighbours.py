"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned on a key that includes the id, so shards are balanced regardless of the
vector distribution. Each query block is run against every shard, and the results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gaitkeeper.llm.vantage_tree import LEAF_SIZE, KnnSearch, VantagePointTree
from gaitkeeper.operators.joins import get_shuffle_partitions
from gaitkeeper.sources.scratch import materialize_counted
from gaitkeeper.tasks import ship_package

RELAXATION = 3.0
SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
MIN_SHARDS = 4

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = RELAXATION,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to `k` nearest vectors for each query as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the inner
    product in double precision. `rank` starts at 1, and ties go to the smaller id. A `relaxation`
    of 1 gives exact results; larger values prune more and may miss neighbours, which `recall`
    measures. Each task holds about `shard_rows` vectors and `block_queries` queries.

    A query never matches its own id or a vector of a different dimension. Rows are skipped if the
    id is null, or the vector is null, zero, or has a null or non-finite component. Duplicate rows
    are separate candidates. Queries are deduplicated by id, keeping the maximum embedding.
    """
    if min(k, relaxation, shard_rows, block_queries, leaf_size) < 1:
        raise ValueError("k, relaxation and all sizes must be at least 1")
    ship_package(vectors.sparkSession)
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    unique_queries, n_queries = materialize_counted(unique_queries)
    n_shards = max(MIN_SHARDS, -(-vectors.count() // shard_rows))
    n_blocks = max(1, -(-n_queries // block_queries))

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(shard) and len(query_block):
            tree = VantagePointTree(*_to_ids_and_matrix(shard), leaf_size)
            results = KnnSearch(
                tree, *_to_ids_and_matrix(query_block), k, relaxation
            ).results()
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        tile_keys = {"length": size("embedding"), "shard": shard, "block": block}
        keyed = df.select(
            "*", *(column.alias(name) for name, column in tile_keys.items())
        )
        # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        return keyed.repartition(get_shuffle_partitions(df), *tile_keys).groupBy(
            *tile_keys
        )

    vector_tiles = group_by_tile(
        _filter_valid_vectors(vectors),
        _hash_bucket(n_shards),
        _explode_buckets(n_blocks),
    )
    query_tiles = group_by_tile(
        unique_queries, _explode_buckets(n_shards), _hash_bucket(n_blocks)
    )
    candidates = vector_tiles.cogroup(query_tiles).applyInArrow(
        search_shard, _NEIGHBOUR_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved.select(join_keys).distinct().withColumn("is_found", lit(True))
    n_expected, n_found = (
        exact.join(hits, join_keys, "left").agg(count("*"), count("is_found")).first()
    )
    return n_found / n_expected if n_expected else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_vectors = df.filter(col("vec_id").isNotNull() & is_valid)
    return valid_vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), n_buckets).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
