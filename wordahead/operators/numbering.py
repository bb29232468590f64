"""Gapless row numbers and running totals that avoid shuffling a whole group to one task.

A plain window function would sort each group in a single task. Instead, each group is split into
sections of consecutive rows. A prefix sum over the few section totals gives each section an
offset, which is added to its local running total.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wordahead.functions.batches import extend_schema
from wordahead.runtime import (
    broadcast_if_small,
    checkpoint,
    distribute_package,
    get_parallelism,
)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column | None = None,
    group_by: Sequence[str] = (),
    section: Column | None = None,
) -> DataFrame:
    """Add ``before``, the group's exclusive running total of ``weight``, and its overall ``total``.

    ``weight`` defaults to 1. ``order_by`` must be unique within a group. ``section`` optionally
    buckets consecutive rows into small sections and must be non-decreasing in that order, such as a
    row number divided by a constant. Without it, sections come from range partitioning on the key.
    """
    columns = df.columns
    weighted = df.withColumn(
        "_weight", lit(1 if weight is None else weight).cast("long")
    )
    if section is None:
        local_totals = _range_partition_and_count(
            weighted, order_by, group_by, weight is None
        )
        section_totals = local_totals.groupBy("_section").agg(
            F.sum("_weight").alias("_weight"), F.min("_counted").alias("_first")
        )
    else:
        sectioned = weighted.withColumn("_section", _section_key(group_by, section))
        section_window = Window.partitionBy("_section").orderBy(*order_by)
        local_totals = sectioned.repartition(
            get_parallelism(df.sparkSession), "_section"
        ).withColumn("_counted", F.sum("_weight").over(section_window) - col("_weight"))
        section_totals = sectioned.groupBy("_section").agg(
            F.sum("_weight").alias("_weight"), lit(0).alias("_first")
        )

    group_window = Window.partitionBy(*(f"_section.{name}" for name in group_by))
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_section._number"))
    offsets = section_totals.select(
        "_section",
        (cumulative_weight - expr("_weight + _first")).alias("_offset"),
        F.sum("_weight").over(group_window).alias("total"),
    )
    if section is None:
        # Without groups there is one section per partition, so the broadcast needs no size check.
        offsets = broadcast_if_small(offsets) if group_by else broadcast(offsets)
    # The left join stops Spark from broadcasting the data side, which would leave very few tasks.
    joined = local_totals.join(offsets, "_section", "left")
    return joined.select(*columns, expr("_offset + _counted AS before"), "total")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by the unique key ``order_by``."""
    numbered = with_running_total(df, order_by, group_by=group_by)
    return numbered.select(*df.columns, col("before").alias(output_col))


def with_partition_running_total(
    df: DataFrame, output_col: str, weight: Column, reset_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive running total of ``weight`` per partition, without a shuffle or a sort.

    The total resets whenever the value of any column in ``reset_cols`` changes.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, offset = None, 0
        for batch in filter(len, batches):
            keys, weights = (
                batch.select(reset_cols).columns,
                batch[output_col].to_numpy(),
            )
            reset_mask = np.zeros(len(batch), bool)
            reset_mask[0] = [key[0] for key in keys] != last_key
            for key in keys:
                codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                reset_mask[1:] |= codes[1:] != codes[:-1]
            totals = offset + np.cumsum(weights) - weights
            totals -= np.maximum.accumulate(totals * reset_mask)
            last_key = [key[-1] for key in keys]
            offset = totals[-1] + weights[-1]
            yield batch.drop_columns(output_col).append_column(
                output_col, pa.array(totals)
            )

    distribute_package(df.sparkSession)
    schema = extend_schema(df, df.columns, f"{output_col} long")
    return df.withColumn(output_col, weight.cast("long")).mapInArrow(accumulate, schema)


def _range_partition_and_count(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str], unit_weights: bool
) -> DataFrame:
    """Range partition, sort and add ``_counted``, which grows by each row's weight in a partition.

    The result is checkpointed because a recomputation could sample different range boundaries.
    """
    spark = df.sparkSession
    sort_key = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(
        get_parallelism(spark), *sort_key
    ).sortWithinPartitions(*sort_key)
    if unit_weights:
        local_totals = sorted_df.withColumn("_counted", monotonically_increasing_id())
    else:
        local_totals = with_partition_running_total(
            sorted_df, "_counted", col("_weight")
        )
    section = _section_key(group_by, spark_partition_id())
    return checkpoint(local_totals.withColumn("_section", section))


def _section_key(group_by: Sequence[str], section_no: Column) -> Column:
    """Build a struct join key. Struct equality is null-safe, so null keys form a regular group."""
    return struct(*group_by, section_no.alias("_number"))
