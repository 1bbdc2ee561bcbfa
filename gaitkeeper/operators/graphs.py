"""Connected components and greedy matching over edge tables of any size.

Both algorithms shrink the graph in distributed passes until no edges remain, materializing each
pass in the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gaitkeeper.operators.frames import union_all
from gaitkeeper.operators.joins import join_many_to_one
from gaitkeeper.sources.scratch import materialize, materialize_counted

EDGES_PER_TASK = 100_000
# A pass that leaves more than this fraction of the edges has stalled on ties.
STALL_RATIO = 0.75


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with a representative of its `component`.

    `edges` has two non-null columns. Each pass merges every node into the lowest-hashed of itself
    and its neighbours. A new hash order removes a constant fraction of the nodes on average, so
    even a long chain takes a logarithmic number of passes (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each order is
    used for two passes, which is enough to contract a star of any size.
    """
    edges, edge_count = materialize_counted(_normalize_edges(edges.toDF("a", "b")))
    mappings = []
    while edge_count:
        mapping = materialize(_find_min_neighbours(edges, order=len(mappings) // 2))
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping)
        edges, edge_count = materialize_counted(_normalize_edges(contracted))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels


def _find_min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(order), endpoint).alias("rank"), col(endpoint).alias("id")
        )

    incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    min_neighbour = F.min(least(build_sort_key("a"), build_sort_key("b")))
    return incident_edges.groupBy("node").agg(min_neighbour["id"].alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = join_many_to_one(rows, labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def greedy_matching(
    edges: DataFrame,
    left: str,
    right: str,
    weight: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute a greedy matching: accept each edge, in order, if both its endpoints are unmatched.

    Edges are ordered by `weight` descending, then `left`, then `right`; endpoint pairs must be
    unique. Two passes alternate, each followed by dropping edges with a matched endpoint. The
    mutual-best pass accepts every edge that ranks first at both endpoints, since those are always
    in the matching. Ties can leave few such edges, as when a class exercises in sync, so the
    sequential pass scans each connected component in order, distributed over the session's shuffle
    partitions. Components with more than `edges_per_task` edges are left to the mutual-best pass
    unless it stalls; only then are they scanned, as far as one task of that size covers.
    """
    columns = [left, right, weight]
    rank = struct((-col(weight)).alias("order"), *columns)
    remaining, edge_count = materialize_counted(edges.select(columns))
    accepted, stalled = [], False
    while edge_count:
        if len(accepted) % 2 == 0:
            matched_edges = _find_mutual_best_edges(remaining.select(columns), rank)
        else:
            if "component" not in remaining.columns:
                remaining = materialize(_with_components(remaining, left, right))
            matched_edges = _take_in_turn(
                remaining, rank, left, right, edges_per_task, stalled
            )
        accepted.append(materialize(matched_edges.select(columns)))
        for endpoint in (left, right):
            remaining = join_many_to_one(
                remaining, accepted[-1].select(endpoint), endpoint, "anti"
            )
        remaining, remaining_count = materialize_counted(remaining)
        edge_count, stalled = (
            remaining_count,
            remaining_count > STALL_RATIO * edge_count,
        )
    return union_all(accepted or [remaining])


def _find_mutual_best_edges(edges: DataFrame, rank: Column) -> DataFrame:
    best_edges = union_all(
        edges.groupBy(endpoint).agg(F.min(rank).alias("edge")).select("edge.*")
        for endpoint in edges.columns[:2]
    )
    return (
        best_edges.groupBy(edges.columns)
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def _with_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    left_node, right_node = (
        concat_ws(":", lit(endpoint), endpoint) for endpoint in (left, right)
    )
    labels = connected_components(edges.select(left_node, right_node))
    return join_many_to_one(edges.withColumn("node", left_node), labels, "node").drop(
        "node"
    )


def _take_in_turn(
    edges: DataFrame,
    rank: Column,
    left: str,
    right: str,
    edges_per_task: int,
    with_large: bool,
) -> DataFrame:
    """Match edges sequentially per component, deferring those beyond its first partition to a later pass."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_nodes = None
        for batch in batches:
            if matched_nodes is None and not batch["opens"].true_count:
                continue
            accept_mask = []
            for a, b, starts_component in zip(
                *(batch[name].to_pylist() for name in (left, right, "opens"))
            ):
                matched_nodes = set() if starts_component else matched_nodes
                endpoints = {(left, a), (right, b)}
                accept_mask.append(
                    matched_nodes is not None and matched_nodes.isdisjoint(endpoints)
                )
                if accept_mask[-1]:
                    matched_nodes |= endpoints
            yield batch.filter(pa.array(accept_mask, pa.bool_()))

    def get_task_count(edge_count: int) -> int:
        return -(-edge_count // edges_per_task)

    aggregations = F.min(rank).alias("first"), count("*").alias("edges")
    component_stats = materialize(edges.groupBy("component").agg(*aggregations))
    is_small = col("edges") <= edges_per_task
    edge_totals = (
        zeroifnull(F.sum(when(condition, col("edges"))))
        for condition in (is_small, ~is_small)
    )
    small_total, large_total = component_stats.agg(*edge_totals).first()
    flagged = join_many_to_one(edges, component_stats, "component").withColumn(
        "opens", rank == col("first")
    )
    flagged = flagged.drop("first")

    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_dfs = [
        flagged.filter(is_small).repartition(
            max(num_partitions, get_task_count(small_total)), "component"
        )
    ]
    if large_total and with_large:
        partitioned_dfs.append(
            flagged.filter(~is_small).repartitionByRange(
                get_task_count(large_total), "component", rank
            )
        )
    sorted_dfs = (df.sortWithinPartitions("component", rank) for df in partitioned_dfs)
    return union_all(
        df.mapInArrow(match_partition, flagged.schema) for df in sorted_dfs
    )
