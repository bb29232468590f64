"""A self-join on a bucket key that verifies candidate pairs inside each task without emitting them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from wordahead.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from wordahead.operators.skew import prepare_for_skew_join
from wordahead.runtime import distribute_package, get_parallelism

type Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
"""Batches of candidate pairs, as arrays of left and right row indices."""

PAIRS_PER_BATCH = 1 << 15
_TILE_KEY = ("bucket", "low", "high")


def replicate_to_tiles(df: DataFrame, salt: Column, num_salts: Column) -> DataFrame:
    """Replicate each row to the ``num_salts`` tiles ``(low, high)`` that include its ``salt``.

    Two rows with different salts share exactly one tile, where ``is_high`` marks their side.
    """
    replicated_df = df.select(
        "*", explode(sequence(lit(0), num_salts - 1)).alias("visited")
    )
    return replicated_df.select(
        *df.columns,
        least(salt, "visited").alias("low"),
        greatest(salt, "visited").alias("high"),
        (salt > col("visited")).alias("is_high"),
    )


def join_on_buckets(
    members: DataFrame,
    row_id: Column,
    weight: Column,
    verify: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Run ``verify`` on all pairs of ``members`` that share a ``bucket`` and return its output.

    ``weight`` is the fraction of one side of a tile that a row occupies. Buckets with a total weight
    above 1 are salted by a hash of ``row_id``, spreading a hot bucket over many small tiles and tasks.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), F.sum(weight).alias("load")
    )
    candidate_buckets = bucket_sizes.filter("size > 1").select(
        "bucket", ceil("load").alias("parts")
    )
    num_salts = col("parts")
    tiles = replicate_to_tiles(
        members.join(prepare_for_skew_join(candidate_buckets), "bucket"),
        pmod(xxhash64(row_id), num_salts),
        num_salts,
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield verify(batch, _iter_candidate_pairs(batch))

    spark = members.sparkSession
    distribute_package(spark)
    sorted_tiles = tiles.repartition(
        get_parallelism(spark), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "is_high")
    return sorted_tiles.mapInArrow(verify_tiles, schema)


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEY))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_bounds(batch)[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Pairs:
    bounds = _tile_bounds(batch)
    rows = np.arange(len(batch))
    tile_ids = segment_ids(np.diff(bounds))
    is_high = batch["is_high"].to_numpy(zero_copy_only=False)
    tile_ends = bounds[1:][tile_ids]
    high_counts = np.diff(lengths_to_offsets(is_high)[bounds])[tile_ids]
    is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
    pair_counts = np.where(is_diagonal, tile_ends - rows - 1, high_counts * ~is_high)
    for chunk in slice_by_weight(pair_counts, PAIRS_PER_BATCH):
        counts = pair_counts[chunk]
        yield np.repeat(rows[chunk], counts), concat_ranges(
            tile_ends[chunk] - counts, counts
        )
