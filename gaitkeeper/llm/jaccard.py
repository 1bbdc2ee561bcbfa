"""Cluster near-duplicate documents using an exact Jaccard join with adaptive prefix filtering.

Shingles are sorted by ascending frequency. If two sets must share n shingles, they still share k
after dropping the last n - k from each. A longer prefix therefore scans more postings but requires
more matches, leaving fewer pairs to verify. Each set chooses its own k by estimated cost (Wang, Li
and Feng, "Can we beat the prefix filtering?", 2012).

A duplicate cluster is never expanded into all of its pairs. Identical sets are deduplicated before
the join. The first pass compares each set only with the leader of each of its posting lists, which
connects most of a cluster. The second pass checks all candidate pairs that are still in different
clusters, so no edge that affects connectivity is missed.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    struct,
    when,
)

from gaitkeeper.llm.documents import wrap_rows, doc_key, unwrap_rows
from gaitkeeper.llm.shingles import SIGNATURE_WORDS, build_candidate_shingle_sets
from gaitkeeper.llm.sieve import split_by_membership
from gaitkeeper.operators.graphs import connected_components
from gaitkeeper.operators.joins import join_many_to_one, plan_skew_tiles, tiled_join
from gaitkeeper.sources.scratch import (
    materialize_result,
    materialize_results,
    materialize,
    materialize_counted,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_MATCHES = 4
# Verification cost per shingle, relative to a cost of 1 for reading one posting.
VERIFY_COST = 0.05


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its cluster's minimum id).

    Each document is represented as a set of shingles of `shingle_words` words, split on ASCII
    whitespace with A-Z lowercased. A shorter document has a single shingle of all its words. Two
    documents are connected if their Jaccard similarity is at least `threshold`, using exact
    arithmetic. Shingles are compared by 64-bit hash. Null texts and texts without words match
    nothing. Duplicate rows each get a result. Rows with null ids are clustered normally, but
    `component_id` is null only if the cluster has no other id.
    """
    return _assign_groups(docs, shingle_words, threshold).select(
        "doc.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each `cluster_near_duplicates` cluster.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    is_later = (col("doc") != col("first")).alias("is_later")
    key_counts = (
        _assign_groups(docs, shingle_words, threshold).groupBy("doc", is_later).count()
    )
    duplicate_keys = materialize(
        key_counts.filter(col("is_later") | (col("count") > 1))
    )
    candidates, unique_rows = split_by_membership(
        wrap_rows(docs, doc=doc_key()), duplicate_keys, "doc"
    )
    deduplicated = candidates.dropDuplicates(["doc"]).join(
        duplicate_keys.filter("is_later"), "doc", "anti"
    )
    return unwrap_rows(unique_rows.select("row").union(deduplicated.select("row")))


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the distinct edges of `cluster_near_duplicates` as (doc_id, other_id, similarity).

    Identical shingle sets are represented by their minimum id. That id has an edge of similarity 1
    to every other id with the same set, and carries all edges to different sets. Rows with a null
    id are excluded.
    """
    exact_threshold = _as_fraction(threshold)

    def compute() -> DataFrame:
        rows, sets = _build_distinct_shingle_sets(
            docs.filter(isnotnull("doc_id")), shingle_words, exact_threshold
        )
        posting_pairs = _join_cross_group_postings(
            _build_initial_postings(sets, exact_threshold), sets, exact_threshold
        )
        edges = _verified(
            materialize(_find_candidate_pairs(posting_pairs, exact_threshold)),
            sets,
            exact_threshold,
        )
        ordered_ids = least("doc_id", "other_doc_id"), greatest(
            "doc_id", "other_doc_id"
        )

        members = (
            rows.select("digest", col("doc.doc_id").alias("other_id"))
            .dropna()
            .distinct()
        )
        identical_pairs = join_many_to_one(
            members, sets.select("digest", "doc_id"), "digest"
        )
        identical_pairs = identical_pairs.select(
            "doc_id", "other_id", lit(1.0).alias("similarity")
        )
        return identical_pairs.filter("doc_id < other_id").union(
            edges.select(*ordered_ids, "similarity")
        )

    return materialize_result(docs.sparkSession, compute)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_distinct_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction
) -> list[DataFrame]:
    """Return per-row (doc, size, digest), and distinct candidate sets with `node` and minimum id."""
    if words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute() -> list[DataFrame]:
        rows = materialize(build_candidate_shingle_sets(docs, words, threshold))
        set_aggs = (
            first(name).alias(name) for name in ("size", "shingles", "signature")
        )
        by_digest = rows.filter(isnotnull("digest")).groupBy("digest")
        sets = by_digest.agg(F.min("doc.doc_id").alias("doc_id"), *set_aggs)
        # Materializing keeps the generated node ids stable across task retries.
        nodes = sets.withColumn("node", monotonically_increasing_id())
        return [rows.select("doc", "size", "digest"), nodes]

    return materialize_results(docs.sparkSession, compute)


def _build_initial_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    postings = materialize_result(
        sets.sparkSession, lambda: adaptive_prefixes(sets, threshold)
    )
    return postings.withColumn("group", col("node"))


def _assign_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's `doc` key, set `size` and its group's representative key (`first`)."""
    exact_threshold = _as_fraction(threshold)

    def compute() -> DataFrame:
        rows, sets = _build_distinct_shingle_sets(docs, shingle_words, exact_threshold)
        groups = sets.select("digest", col("node").alias("group"))
        groups = materialize(
            reduce(
                _relabel_groups, _compute_group_merges(sets, exact_threshold), groups
            )
        )
        members = join_many_to_one(rows.dropna(), groups, "digest")
        members = materialize(members.drop("digest"))
        representative = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"].alias(
            "first"
        )
        assigned = join_many_to_one(
            members, materialize(members.groupBy("group").agg(representative)), "group"
        )
        singletons = rows.filter(isnull("digest")).select(
            "doc", "size", col("doc").alias("first")
        )
        return singletons.union(assigned.select(singletons.columns))

    return materialize_result(docs.sparkSession, compute)


def _compute_group_merges(sets: DataFrame, threshold: Fraction) -> list[DataFrame]:
    """Return label mappings that, applied in order, put all connected sets in the same group."""

    def compute_merges(posting_pairs: DataFrame) -> list[DataFrame]:
        pairs, count = materialize_counted(
            _find_candidate_pairs(posting_pairs, threshold)
        )
        if not count:
            return []
        edges = _verified(pairs, sets, threshold)
        return [connected_components(edges.select("group", "other_group"))]

    postings = _build_initial_postings(sets, threshold)
    leader_merges = compute_merges(_join_posting_leaders(postings))
    return leader_merges + compute_merges(
        _join_cross_group_postings(
            reduce(_relabel_groups, leader_merges, postings), sets, threshold
        )
    )


def adaptive_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix postings (shingle, node, size, rest, matches) from (node, size, shingles).

    `rest` is the number of shingles remaining in the set, including this one, and `matches` is the
    k chosen for the set. The cost estimate uses the fact that a prefix scanning p postings yields
    at most p / k candidates. Shingles unique to one set sort first but need no posting.
    """
    exploded = sets.select("node", "size", explode("shingles").alias("shingle"))
    other_counts = exploded.groupBy("shingle").agg((F.count("*") - 1).alias("others"))
    shared = join_many_to_one(
        exploded, materialize(other_counts.filter(col("others") > 0)), "shingle"
    )

    node_window = Window.partitionBy("node")
    running_window = node_window.orderBy("others", "shingle").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared.withColumns(
        {
            "rest": F.count("*").over(full_window)
            - row_number().over(running_window)
            + 1,
            "read": F.sum("others").over(running_window),
        }
    )
    min_overlap = ceil(col("size") * threshold.numerator / threshold.denominator)
    k = col("k")
    longest_prefixes = ranked.withColumn("k", min_overlap - col("rest") + 1).filter(
        k <= MAX_MATCHES
    )
    cost = col("read") * (1 + VERIFY_COST * col("size") / k)
    best_k = F.min(when(k >= 1, struct(cost, k))).over(node_window)["k"]
    prefixes = longest_prefixes.withColumn("matches", best_k).filter(
        k <= col("matches")
    )
    return prefixes.select("shingle", "node", "size", "rest", "matches")


def _join_posting_leaders(postings: DataFrame) -> DataFrame:
    """Join each posting to its list's leader: the set in which the shingle appears earliest.

    Among near duplicates this is the least modified one, so it is most likely to match the others.
    """
    fields = [name for name in postings.columns if name != "shingle"]
    leader = F.min(struct(col("size") - col("rest"), *fields)).alias("leader")
    leaders = postings.groupBy("shingle").agg(leader)
    leaders = _prefix_other_columns(
        leaders.select("shingle", *(f"leader.{name}" for name in fields))
    )
    return join_many_to_one(postings, materialize(leaders), "shingle")


def _join_cross_group_postings(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Self-join each posting list for possible matches, skipping pairs within its largest group.

    The Hamming distance between signatures is a lower bound on the size of the sets' symmetric
    difference. This prunes the many near-duplicate pairs that fall just below the threshold
    (Sandes et al., "Bitmap filter").
    """
    group_stats = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max(struct("members", "group"))["group"].alias("majority"),
        F.min("smallest").alias("smallest"),
        F.count("*").alias("groups"),
    )
    multi_group = join_many_to_one(
        postings, materialize(shingle_stats.filter(col("groups") > 1)), "shingle"
    )
    max_overlap = col("rest") + col("matches") - 1
    candidates = multi_group.filter(
        _meets_threshold(max_overlap, col("size") + col("smallest"), threshold)
    )
    is_minority = (col("group") != col("majority")).alias("is_outside")
    with_signatures = candidates.join(sets.select("node", "signature"), "node")
    candidates = materialize(
        with_signatures.select(*postings.columns, "signature", is_minority)
    )

    minority_postings = candidates.filter("is_outside")
    tiles = plan_skew_tiles(
        minority_postings.select("shingle"), candidates.select("shingle")
    )
    posting_pairs = tiled_join(
        minority_postings, _prefix_other_columns(candidates), "shingle", tiles
    )
    is_canonical_pair = ~col("other_is_outside") | (col("node") < col("other_node"))
    signature = col("signature")
    other_signature = col("other_signature")
    hamming_distance = sum(
        bit_count(signature[i].bitwiseXOR(other_signature[i]))
        for i in range(SIGNATURE_WORDS)
    )
    size_sum = col("size") + col("other_size")
    return posting_pairs.filter(
        is_canonical_pair
        & _meets_threshold(
            shiftright(size_sum - hamming_distance, 1), size_sum, threshold
        )
    )


def _find_candidate_pairs(posting_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-group set pairs whose prefix overlap reaches the smaller of their `matches`."""
    size_sum = col("size") + col("other_size")
    required_matches = least("matches", "other_matches")
    position_filter = _meets_threshold(
        least("rest", "other_rest") + required_matches - 1, size_sum, threshold
    )
    length_filter = _meets_threshold(least("size", "other_size"), size_sum, threshold)
    filtered = posting_pairs.filter(
        (col("group") != col("other_group")) & position_filter & length_filter
    )

    def select_endpoint(name: str, is_lower: bool) -> Column:
        use_left = (col("node") < col("other_node")) == is_lower
        return when(use_left, col(name)).otherwise(col(f"other_{name}"))

    lower_cols = [select_endpoint(name, True).alias(name) for name in ("node", "group")]
    higher_cols = [
        select_endpoint(name, False).alias(f"other_{name}")
        for name in ("node", "group")
    ]
    match_counts = filtered.groupBy(
        *lower_cols, *higher_cols, required_matches.alias("needed")
    ).count()
    return match_counts.filter(col("count") >= col("needed")).drop("count", "needed")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs whose full sets meet the threshold, with their ids and `similarity`."""
    full_sets = sets.select("node", "doc_id", "shingles")
    joined = join_many_to_one(
        join_many_to_one(pairs, full_sets, "node"),
        _prefix_other_columns(full_sets),
        "other_node",
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("other_shingles")
    similar_pairs = joined.filter(_meets_threshold(overlap, size_sum, threshold))
    return similar_pairs.withColumn("similarity", overlap / (size_sum - overlap))


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _prefix_other_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in rows.columns)
    )


def _relabel_groups(rows: DataFrame, labels: DataFrame) -> DataFrame:
    merged = join_many_to_one(rows, labels.toDF("group", "merged"), "group", "left")
    return merged.withColumn("group", coalesce("merged", "group")).drop("merged")
