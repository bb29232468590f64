"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wordahead.llm.frames import pack_columns, unpack_columns
from wordahead.runtime import broadcast_if_small, checkpoint

type Weights = Callable[[Column, Column], Column]
"""Gives a source's target weight, on any scale, from its name and its present size."""


def fixed_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Weights by name. The key ``None`` is the null source; unnamed sources weigh ``others``."""
    if not all(0 <= weight < float("inf") for weight in (*weights.values(), others)):
        raise ValueError("weights must be finite and not negative")

    def look_up(source: Column, size: Column) -> Column:
        named = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*named, lit(float(others)))

    return look_up


def tempered_weights(exponent: float) -> Weights:
    """Weights that follow a power of the size: 1 keeps the mix, and 0 makes all sources equal."""
    return lambda source, size: F.pow(size, exponent)


def compute_sampling_rates(
    sized: DataFrame, weights: Weights, epochs: float = 1.0
) -> DataFrame:
    """``(source, target_share, rate)`` for rows of ``(source, size)``.

    Repeating each document ``rate`` times gives its source ``target_share`` of a corpus that is
    ``epochs`` times the present size. A source of size 0 cannot fill a share, and gets none.
    """
    size = col("size")
    sources = sized.groupBy("source").agg(F.sum(size.cast("double")).alias("size"))
    weight = when(size > 0, weights(col("source"), size)).otherwise(0.0)
    sources = checkpoint(sources.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum(size), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = when(size > 0, share * (epochs * (total_size or 0.0)) / size).otherwise(0.0)
    return sources.select("source", share.alias("target_share"), rate.alias("rate"))


def poisson_quantile(rate: Column, uniform: Column) -> Column:
    """The smallest count whose Poisson distribution function exceeds ``uniform``.

    Probabilities are carried as logarithms, as ``exp(-rate)`` vanishes for rates over 745. The sum
    ends where less is left of the distribution than a double can tell from nothing.
    """

    def state(log_mass: Column, below: Column, count: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), below.alias("below"), count.alias("count")
        )

    def advance(so_far: Column, count: Column) -> Column:
        below = so_far["below"] + exp(so_far["log_mass"])
        reached = when(below <= uniform, count).otherwise(so_far["count"])
        return state(so_far["log_mass"] + log(rate / count), below, reached)

    counts = sequence(lit(1), ceil(rate + 9 * sqrt(rate) + 20).cast("int"))
    return aggregate(counts, state(-rate, lit(0.0), lit(0)), advance)["count"]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Repeat and drop documents so that sources meet their weights in expectation, then shuffle.

    Shares are measured in documents, or in ``size`` (such as a token count; null counts as 0).
    Returns one row per copy, ordered by ``shuffle_key``, with ``copy_no`` (from 0), ``n_copies``,
    ``rate`` and ``target_share``. Counts and order follow from hashes of the seed and the id, so
    they depend neither on partitioning nor on retries. Rows with equal ids, or with none, draw the
    same number. A null source is a source like any other, and texts are never looked at.
    """
    if epochs < 0:
        raise ValueError("epochs must not be negative")
    source = col(source_column)
    size = lit(1) if size is None else size
    sized = documents.select(source.alias("source"), size.alias("size"))
    rates = compute_sampling_rates(sized, weights, epochs).withColumnRenamed(
        "source", "rated"
    )
    rated = pack_columns(documents, id=col(id_column), source=source).join(
        broadcast_if_small(rates), col("source").eqNullSafe(col("rated"))
    )
    uniform = shiftrightunsigned(xxhash64(lit(seed), lit("count"), "id"), 11) / 2.0**53
    counted = rated.withColumn("n_copies", poisson_quantile(col("rate"), uniform))
    numbers = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    copies = counted.withColumn("copy_no", explode(numbers)).withColumn(
        "shuffle_key", xxhash64(lit(seed), lit("order"), "id", "copy_no")
    )
    added = ("copy_no", "n_copies", "rate", "target_share", "shuffle_key")
    return unpack_columns(copies, {name: col(name) for name in added}).orderBy(
        "shuffle_key"
    )
