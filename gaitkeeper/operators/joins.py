"""Skew-aware joins that keep tasks balanced when one key holds a large fraction of the rows.

Each returns the same rows as a regular join. They differ in what they expect of the right side:

- `lookup`: a much smaller table with few rows per key, such as the consents for each email;
- `fan_out`: a much smaller table where a key may have millions of rows, such as a reused serial;
- `join_many_to_one`: a table of any size with one row per key;
- `tiled_join`: another large table, joined many-to-many;
- `skew_join`: like `tiled_join`, but a row may also have millions of duplicates.

Unless the right side is broadcast, hot keys are detected by sampling, which costs an extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from gaitkeeper.functions.quoting import identifier
from gaitkeeper.operators.sizes import (
    estimated_bytes,
    estimate_fits_broadcast,
    is_broadcastable,
)
from gaitkeeper.sources.scratch import materialize

COPIES = "copies"
SALTS = 16
COPIES_IN_PLACE = 1_024
COPIES_PER_PIECE = 256

# A key is hot if it exceeds either tile limit, at which point ten or more of its rows are sampled.
PROBE_RATE = 0.01
ROWS_PER_TILE = 100_000
PAIRS_PER_TILE = 1_000_000
MAX_TILED_KEYS = 4_096
_CHUNKS_PER_SPLIT = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    when: Column | None = None,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key (inner, left, semi or anti).

    `when` is an additional join condition. Non-key column names must differ between the two sides.

    The table is broadcast if its estimated or, failing that, measured size is small enough.
    Otherwise each hot key is salted into `SALTS` buckets, and adaptive query execution splits any
    partitions that are still skewed.
    """
    table = _prune_lookup_table(table, rows, key)
    if is_broadcastable(table):
        return _join(rows, broadcast(table), [key], how, when)
    salted_sides = _salt_hot_keys(rows, table, key, _find_hot_keys(rows, key))
    return _join(*salted_sides, [key, "_salt"], how, when).drop("_salt")


def fan_out(
    rows: DataFrame, table: DataFrame, key: str, when: Column | None = None
) -> DataFrame:
    """Return each row once per matching table row, without the table's columns.

    Keys with up to `COPIES_IN_PLACE` table rows use a regular lookup. For larger keys, the table
    rows are aggregated into counts and split, so that the expansion runs across multiple tasks.
    """

    def join_directly(table: DataFrame) -> DataFrame:
        return lookup(rows, table, key, when=when).select(rows.columns)

    pruned_table = _prune_lookup_table(table, rows, key)
    key_counts = pruned_table.dropna(subset=[key]).groupBy(key).count()
    row_count = col("count")
    num_splits = least(
        ceil(row_count / COPIES_PER_PIECE), lit(_get_max_splits(rows))
    ).alias("_parts")
    split_plan = _select_heaviest_keys(
        key_counts.filter(row_count > COPIES_IN_PLACE),
        row_count,
        [col(key), num_splits],
    )
    if split_plan is None:
        return join_directly(table)
    if not is_broadcastable(pruned_table):
        return _salted_fan_out(rows, pruned_table, key, when, split_plan, pinned=False)
    # When the remaining keys can be broadcast, a second scan is cheaper than shuffling every row.
    is_hot = col(key).isin([row[key] for row in split_plan.collect()])
    hot_result = _salted_fan_out(
        rows.filter(is_hot),
        pruned_table.filter(is_hot),
        key,
        when,
        split_plan,
        pinned=True,
    )
    return join_directly(table.filter(~is_hot)).unionByName(hot_result)


def _salted_fan_out(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    when: Column | None,
    split_plan: DataFrame,
    *,
    pinned: bool,
) -> DataFrame:
    """Run a salted `fan_out`, replicating each row to every split of its key in `split_plan`."""

    def with_split_count(side: DataFrame) -> DataFrame:
        return side.join(broadcast(split_plan), key, "left").fillna({"_parts": 1})

    row_counts = table.groupBy(table.columns).agg(F.count("*").alias("_copies"))
    split_id = pmod(xxhash64(*table.columns, "_piece"), "_parts")
    chunks = with_split_count(
        _split_copies_into_chunks(row_counts, "_copies")
    ).withColumn("_part", split_id)
    hot_keys = (
        [row[key] for row in split_plan.collect()]
        if pinned
        else _find_hot_keys(rows, key)
    )
    salted, chunks = _salt_hot_keys(rows, chunks, key, hot_keys)
    replicated = with_split_count(salted).withColumn(
        "_part", _explode_range(col("_parts"))
    )
    join_keys = [key, "_part", "_salt"]
    if pinned:
        # Chunks are small until exploded, so fix the partition count to prevent coalescing.
        num_partitions = get_shuffle_partitions(rows)
        replicated = replicated.repartition(num_partitions, *join_keys)
        chunks = chunks.repartition(num_partitions, *join_keys)
    joined = _join(replicated, chunks.hint("merge"), join_keys, "inner", when)
    return _explode_copies(joined, "_copies").select(rows.columns)


def _prune_lookup_table(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in `rows` when that side is smaller, as in a micro-batch."""
    if estimate_fits_broadcast(table) or 2 * estimated_bytes(rows) > estimated_bytes(
        table
    ):
        return table
    return _join(table, rows.select(rows[key]).distinct(), [key], "semi", None)


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    when: Column | None,
) -> DataFrame:
    # Qualify the keys, or a missing `user` column would resolve to the session's login name.
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(f"rows.{key}") == col(alias) for key, alias in aliases.items()]
    conditions += [] if when is None else [when]
    joined = rows.alias("rows").join(table.withColumnsRenamed(aliases), conditions, how)
    return joined.drop(*aliases.values())


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    """Sample for keys larger than half an average partition; may include false positives."""
    if estimate_fits_broadcast(rows):
        return []
    min_frequency = 1 / min(2 * get_shuffle_partitions(rows), MAX_TILED_KEYS)
    sampled = rows.select(rows[key].alias("key")).sample(PROBE_RATE, seed=0).dropna()
    return sampled.freqItems(["key"], min_frequency).first()[0]


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, hot_keys: list
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides, replicating the table's hot-key rows once per salt value.

    The salt is a hash of the row's timestamp (bigint) columns, if it has any. It is deterministic,
    so predicate pushdown still works, and the scan reads few if any extra columns.
    """
    time_columns = [
        rows[identifier(name)]
        for name, dtype in rows.drop(key).dtypes
        if dtype == "bigint"
    ]
    salt = pmod(F.hash(*(time_columns or _get_hashable_columns(rows))), SALTS)
    needs_salt = rows[key].isNull() | rows[key].isin(hot_keys)
    num_salts = F.when(table[key].isin(hot_keys), SALTS).otherwise(1)
    salted = rows.withColumn("_salt", F.when(needs_salt, salt).otherwise(0))
    return salted, table.withColumn("_salt", _explode_range(num_salts))


def _get_hashable_columns(rows: DataFrame) -> list[Column]:
    hashable_names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return [rows[identifier(name)] for name in hashable_names]


def join_many_to_one(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a table with one row per key (inner, left, semi or anti).

    Where `lookup` would replicate the whole table for every salt, this scans the left keys once
    more and replicates only the hot ones.
    """
    if estimate_fits_broadcast(table):
        return _join(rows, broadcast(table), [key], how, None)
    tiles = None if estimate_fits_broadcast(rows) else plan_skew_tiles(rows.select(key))
    joined = tiled_join(rows, table, key, tiles, how=how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def plan_skew_tiles(
    left_keys: DataFrame, right_keys: DataFrame | None = None, *, exact: bool = False
) -> DataFrame | None:
    """Plan how to split join keys too large for one task, or return None if there are none.

    Each input holds one side's key column, optionally followed by `COPIES`. Omit `right_keys` if
    the right side has one row per key. Unless `exact` is set, sizes are estimated from a sample,
    which affects only how work is distributed. The result has at most `MAX_TILED_KEYS` rows: the
    heaviest keys, with their number of left and right splits.
    """
    sample_rate = 1.0 if exact else PROBE_RATE

    def sample_keys(keys: DataFrame, side: str) -> DataFrame:
        # Sample in proportion to the copy count, then weight each row to cover the unsampled ones.
        copies = col(COPIES) if len(keys.columns) > 1 else lit(1)
        sampled = keys.filter(rand(seed=0) < copies * sample_rate)
        return sampled.select(
            keys[0].alias("_key"), greatest(copies, lit(1 / sample_rate)).alias(side)
        )

    def estimate_count(side: str) -> Column:
        return coalesce(F.sum(side), lit(1 / sample_rate)).alias(side)

    sampled, right_estimate = sample_keys(left_keys, "left"), lit(1.0).alias("right")
    if right_keys is not None:
        sampled = sampled.unionByName(
            sample_keys(right_keys, "right"), allowMissingColumns=True
        )
        right_estimate = estimate_count("right")
    key_counts = sampled.groupBy("_key").agg(estimate_count("left"), right_estimate)
    left_count = col("left")
    right_count = col("right")
    load = greatest(
        left_count * right_count / PAIRS_PER_TILE,
        (left_count + right_count) / ROWS_PER_TILE,
    )
    num_tiles = least(ceil(load), lit(_get_max_splits(left_keys)))
    # Keep tiles as square as possible to minimize row replication.
    left_splits = least(ceil(sqrt(num_tiles * left_count / right_count)), num_tiles)
    split_columns = [
        left_splits.alias("_left_parts"),
        ceil(num_tiles / left_splits).alias("_right_parts"),
    ]
    return _select_heaviest_keys(
        key_counts.filter(load > 1), load, [col("_key"), *split_columns]
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tiles: DataFrame | None,
    also_on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join on `key` and `also_on`, distributing the hot keys in `tiles` across multiple tasks.

    A hot key's rows are split on both sides, and each combination of a left and a right split forms
    one tile, so every pair is produced exactly once. Other keys are not replicated.
    Left, semi and anti joins require tiles planned for the left side only.
    """
    if tiles is None:
        return left.join(right, [key, *also_on], how)
    join_keys = [key, *also_on, "_left_part", "_right_part"]

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        # Unlike a random number, the partition ID is stable across task retries.
        row_hash = xxhash64(*_get_hashable_columns(rows), spark_partition_id())
        this_splits, other_splits = (
            coalesce(f"_{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        return (
            rows.join(broadcast(tiles), rows[key].eqNullSafe(col("_key")), "left")
            .withColumn(f"_{this_side}_part", pmod(row_hash, this_splits))
            .withColumn(f"_{other_side}_part", _explode_range(other_splits))
            .drop(*tiles.columns)
            # Tiles are small before the join, so fix the partition count to prevent coalescing.
            .repartition(get_shuffle_partitions(rows), *join_keys)
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), join_keys, how
    )
    return joined.drop("_left_part", "_right_part")


def skew_join(
    left: DataFrame, right: DataFrame, key: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Inner join, distributing a hot key's output across tasks even if its rows are identical.

    Either side may have a `COPIES` column, a positive count of the rows each row represents.
    Duplicates of likely hot keys are collapsed into counts so that they are never shuffled. The
    counts are then divided among the tiles and expanded only after the join.
    """
    sides = [rows.dropna(subset=[key]) for rows in (left, right)]

    def select_keys(rows: DataFrame) -> DataFrame:
        return rows.select([name for name in (key, COPIES) if name in rows.columns])

    def join_and_expand(
        sides: Sequence[DataFrame], tiles: DataFrame | None
    ) -> DataFrame:
        count_columns = ("_left_copies", "_right_copies")
        renamed = (
            rows.withColumnRenamed(COPIES, name)
            for rows, name in zip(sides, count_columns)
        )
        joined = tiled_join(*renamed, key, tiles, also_on).drop("_piece")
        return reduce(
            _explode_copies,
            [name for name in count_columns if name in joined.columns],
            joined,
        )

    hot_candidates = plan_skew_tiles(*map(select_keys, sides))
    if hot_candidates is None:
        return join_and_expand(sides, None)

    def filter_by_hot_keys(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            broadcast(hot_candidates.select(col("_key").alias(key))), key, how
        )

    hot_sides = [
        materialize(_collapse_duplicates(filter_by_hot_keys(rows, "semi")))
        for rows in sides
    ]
    tiles = plan_skew_tiles(*map(select_keys, hot_sides), exact=True)
    if tiles is not None:
        hot_sides = [
            _split_copies_for_tiles(rows, key, tiles, side)
            for rows, side in zip(hot_sides, ("left", "right"))
        ]
    unskewed_result = join_and_expand(
        [filter_by_hot_keys(rows, "anti") for rows in sides], None
    )
    return unskewed_result.unionByName(join_and_expand(hot_sides, tiles))


def _collapse_duplicates(rows: DataFrame) -> DataFrame:
    copies = F.sum(COPIES) if COPIES in rows.columns else F.count("*")
    return rows.groupBy([rows[name] for name in rows.columns if name != COPIES]).agg(
        copies.alias(COPIES)
    )


def _split_copies_for_tiles(
    rows: DataFrame, key: str, tiles: DataFrame, side: str
) -> DataFrame:
    """Divide each row's copy count evenly into enough chunks to cover all splits of its side."""
    split_counts = tiles.select(
        col("_key").alias(key), col(f"_{side}_parts").alias("_parts")
    )
    num_chunks = least(COPIES, coalesce(col("_parts") * _CHUNKS_PER_SPLIT, lit(1)))
    chunks = rows.join(broadcast(split_counts), key, "left").withColumn(
        "_piece", _explode_range(num_chunks)
    )
    chunk_size = floor((col(COPIES) + col("_piece")) / num_chunks)
    return chunks.withColumn(COPIES, chunk_size).drop("_parts")


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its `copies` column, then drop that column.

    Small counts are expanded in place. Large counts are split into chunks and repartitioned
    first, so that no single task has to write all copies of a row.
    """
    is_large = col(copies) > COPIES_IN_PLACE
    chunks = _split_copies_into_chunks(rows.filter(is_large), copies)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows), *chunks.columns
    ).drop("_piece")
    return _explode_copies(rows.filter(~is_large).unionByName(repartitioned), copies)


def _split_copies_into_chunks(rows: DataFrame, copies: str) -> DataFrame:
    """Split each row's copy count into chunks of up to `COPIES_PER_PIECE`, indexed by `_piece`."""
    count = col(copies)
    chunks = rows.withColumn("_piece", _explode_range(ceil(count / COPIES_PER_PIECE)))
    remaining = count - col("_piece") * COPIES_PER_PIECE
    return chunks.withColumn(copies, least(remaining, lit(COPIES_PER_PIECE)))


def _explode_copies(rows: DataFrame, copies: str) -> DataFrame:
    explode_expr = explode(array_repeat(lit(True), col(copies).cast("int")))
    return rows.withColumn("_copy", explode_expr).drop(copies, "_copy")


def _explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to `count - 1`. `count` must be positive."""
    return explode(sequence(lit(0), count - 1))


def _get_max_splits(rows: DataFrame) -> int:
    """Return the split limit per key, allowing several per task to offset uneven hashing."""
    return 4 * get_shuffle_partitions(rows)


def _select_heaviest_keys(
    keys: DataFrame, weight: Column, columns: Sequence[Column]
) -> DataFrame | None:
    """Return the top keys by weight as a broadcastable DataFrame, or None if there are no keys.

    Keys beyond the `MAX_TILED_KEYS` limit are still joined, but are not split.
    """
    top_keys = (
        keys.orderBy(weight.desc()).limit(MAX_TILED_KEYS).select(*columns).toArrow()
    )
    return keys.sparkSession.createDataFrame(top_keys) if top_keys.num_rows else None
