"""Mix sources to target weights using Poisson sampling.

Each source gets a sampling rate that upsamples or downsamples it to its target share. The number of
copies of each document is Poisson-distributed with that mean. The random draw is derived from a
hash of the document, so tasks need no coordination and the mix is deterministic across reruns and
task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    factorial,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from gaitkeeper.llm.documents import (
    wrap_rows,
    doc_key,
    index_range,
    unwrap_rows,
    text_or_empty,
)
from gaitkeeper.operators.joins import (
    COPIES_IN_PLACE,
    join_many_to_one,
    get_shuffle_partitions,
)
from gaitkeeper.sources.scratch import materialize

Weights = Mapping[str | None, float]

TEMPERATURE = 2.0


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size`, target `share` of the mix and sampling `rate`.

    Size is the text length in UTF-8 bytes, plus one per document for its terminator. The target mix
    size is `epochs` times the corpus size. Shares are `weights` normalised over the sources
    present; a source without a weight gets a share of zero. By default, shares are proportional to
    size ** (1 / temperature), which favours small sources. Null is treated as its own source.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(0 <= value < math.inf for value in values_to_check):
        raise ValueError(
            "temperature must be positive; weights and epochs finite and not negative"
        )
    size = F.sum(octet_length(text_or_empty()).cast("long") + 1).alias("size")
    sources = docs.groupBy(_source()).agg(size)
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named_weights = [
            (name, float(value)) for name, value in weights.items() if name is not None
        ]
        weight_map = create_map(*(lit(item) for pair in named_weights for item in pair))
        mapped_weight = coalesce(
            try_element_at(weight_map, col("source")).cast("double"), lit(0.0)
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )

    sources = materialize(sources.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample documents at the rates from `compute_sampling_rates` and shuffle them globally.

    If `numbered`, the output includes `copy`, a zero-based index over a document's copies, and
    `shuffle_key`, the ascending sort key. Documents sampled zero times are dropped. Rows with the
    same id and text get the same count, and each is repeated that many times. Null and empty texts
    are included.
    """
    rates = compute_sampling_rates(
        docs, weights, temperature=temperature, epochs=epochs
    )
    # Wrap the join key in a struct to make it null-safe, so the null source also matches.
    rate_lookup = rates.select(struct("source").alias("source"), "rate")
    rows = wrap_rows(
        docs, source=struct(_source()), draw=xxhash64(lit(seed), doc_key())
    )
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    with_counts = join_many_to_one(rows, rate_lookup, "source").select(
        "row", "draw", poisson_quantile(col("rate"), uniform).alias("copies")
    )

    chunk_indices = index_range(ceil(col("copies") / COPIES_IN_PLACE))
    with_counts = with_counts.withColumn("piece", explode(chunk_indices))
    if not rates.filter(col("rate") > COPIES_IN_PLACE).isEmpty():
        # Avoid skew: otherwise the task that reads a tiny, heavily upsampled source makes all copies.
        with_counts = with_counts.repartition(
            get_shuffle_partitions(docs), "draw", "piece"
        )
    first_copy = col("piece") * COPIES_IN_PLACE
    last_copy = least(first_copy + COPIES_IN_PLACE, col("copies")) - 1
    copies = with_counts.select(
        "row", "draw", explode(sequence(first_copy, last_copy)).alias("copy")
    )

    # Duplicate rows share a shuffle key; the partition id lets the sort spread them across tasks.
    sort_keys = {
        "shuffle_key": xxhash64("draw", "copy"),
        "partition": spark_partition_id(),
    }
    shuffled = copies.withColumns(sort_keys).orderBy(*sort_keys)
    return (
        unwrap_rows(shuffled, "copy", "shuffle_key")
        if numbered
        else unwrap_rows(shuffled)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    The search covers nine standard deviations on either side of the mean, beyond which the tails
    are negligible in double precision. Terms are computed in log space to avoid underflow for any
    mean.
    """
    lower_bound = greatest(floor(mean - 9 * sqrt(mean)), lit(0))
    upper_bound = ceil(mean + 9 * sqrt(mean)) + 12

    def make_state(count: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), remaining.alias("left"))

    def update_state(acc: Column, count: Column) -> Column:
        pmf = exp(count * log(mean) - mean - _log_factorial(count))
        return when(acc["left"] < 0, acc).otherwise(
            make_state(count, acc["left"] - pmf)
        )

    final_state = aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lower_bound, probability),
        update_state,
    )
    return when(mean > 0, final_state["count"]).otherwise(0)


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) directly while n! fits in a long, and by Stirling's series otherwise."""
    x = n.cast("double")
    series = (
        x * log(x) - x + log(math.tau * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    )
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(series)


def _source() -> Column:
    return col("source").cast("string").alias("source")
