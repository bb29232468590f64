"""Parameter averaging and diagnostics for the model weights that workers submit.

Weights are aggregated element-wise, so no task ever holds every worker's replica of a row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from wordahead.functions.vectors import is_finite, integer_divide
from wordahead.operators.skew import prepare_for_skew_join
from wordahead.runtime import get_parallelism

ROW_KEY = ["run_id", "round_no", "tensor", "row_no"]
WORKERS_PER_GROUP = 256


def average_weights(replicas: DataFrame) -> DataFrame:
    """Return the unweighted mean of each matrix row across the workers that had examples.

    ``vals`` is null if the workers' rows differ in length or contain null or non-finite values.
    """
    position = col("place")
    workers = col("workers")
    per_element = (
        _group_active_replicas(replicas)
        .select(*ROW_KEY, posexplode_outer("vals").alias("place", "value"))
        .groupBy(*ROW_KEY, position)
        .agg(
            count("*").alias("workers"),
            avg("value").alias("mean"),
            bool_and(position.isNull() | is_finite(col("value"))).alias("finite"),
        )
    )
    # Each worker contributes one element at position 0, or a null position if its row is empty.
    num_workers = F.sum(when(position.isNull() | (position == 0), workers))
    is_valid = bool_and("finite") & (F.min(workers) == num_workers)
    means = sort_array(
        collect_list(when(position.isNotNull(), struct(position, "mean")))
    )
    return per_element.groupBy(*ROW_KEY).agg(
        num_workers.alias("workers"), when(is_valid, means["mean"]).alias("vals")
    )


def compute_weight_drift(replicas: DataFrame) -> DataFrame:
    """Return each worker's Euclidean distance from the mean weights, skipping rows with no mean."""
    means = average_weights(replicas).select(*ROW_KEY, col("vals").alias("mean"))
    squared_diffs = zip_with(
        "vals", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return (
        _group_active_replicas(replicas)
        .join(prepare_for_skew_join(means), ROW_KEY)
        .groupBy("run_id", "round_no", "worker_no")
        .agg(
            count("*").alias("rows_sent"),
            count("mean").alias("rows_compared"),
            sqrt(F.sum(squared_distance)).alias("distance"),
        )
    )


def compute_tensor_statistics(replicas: DataFrame) -> DataFrame:
    """Return summary statistics of each tensor's weights across all workers, including idle ones."""
    finite_value = when(is_finite(col("value")), col("value").cast("double"))
    return (
        _deduplicate(replicas)
        .select(*ROW_KEY, posexplode_outer("vals").alias("place", "value"))
        .groupBy("run_id", "round_no", "tensor")
        .agg(
            count(finite_value).alias("finite_values"),
            (count("place") - count(finite_value)).alias("bad_values"),
            avg(F.abs(finite_value)).alias("mean_magnitude"),
            stddev_pop(finite_value).alias("stddev"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def _deduplicate(replicas: DataFrame) -> DataFrame:
    return replicas.dropDuplicates([*ROW_KEY, "worker_no"])


def _group_active_replicas(replicas: DataFrame) -> DataFrame:
    """Keep workers that had examples, repartition by row key and worker group, and deduplicate.

    Each bounded group of workers is colocated before its rows are exploded, so only its partial
    aggregates are shuffled again.
    """
    worker_group = integer_divide(col("worker_no"), WORKERS_PER_GROUP)
    active = replicas.filter(col("examples") > 0).withColumn("crew", worker_group)
    repartitioned = active.repartition(
        get_parallelism(replicas.sparkSession), *ROW_KEY, "crew"
    )
    return repartitioned.dropDuplicates([*ROW_KEY, "crew", "worker_no"])
