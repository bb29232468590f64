"""Data skew helpers that keep a hot key from overloading a single task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows that may be skewed on the join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate that is still partitioned by the join key would skip that shuffle.
    """
    return aggregated_df.hint("rebalance")


def distinct_without_skew(df: DataFrame) -> DataFrame:
    """Apply ``distinct`` after a join without inheriting the join's skewed partitioning."""
    return df.select(struct(*df.columns).alias("row")).distinct().select("row.*")


def drop_stream_duplicates(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream with a map-side pass before the shuffle, as Spark does in batch mode."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)
