"""Loss curves, throughput and straggler metrics from the workers' per-minibatch reports.

Reports may arrive duplicated or out of order, so they are always deduplicated before aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    unix_micros,
    when,
)

from wordahead.functions.vectors import is_finite, integer_divide
from wordahead.operators.skew import prepare_for_skew_join

REPORT_KEY = ["run_id", "worker_no", "iteration"]
QUANTILE_ACCURACY = 2000


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep one report per run, worker and iteration."""
    return reports.dropDuplicates(REPORT_KEY)


def weighted_mean_loss() -> Column:
    """Return the mean of finite scores weighted by example count, or null if the weights sum to 0."""
    weight = when(is_finite(col("score")), col("examples"))
    return try_divide(F.sum(weight * col("score")), F.sum(weight))


def elapsed_ms() -> Column:
    """Return the whole milliseconds from the earliest start to the latest end in a report group."""
    start = unix_micros("started_at")
    micros = F.max(start + 1000 * coalesce("duration_ms", lit(0))) - F.min(start)
    return integer_divide(micros - pmod(micros, lit(1000)), 1000)


def compute_loss_curves(reports: DataFrame) -> DataFrame:
    """Return one loss curve point per run, epoch and averaging round."""
    learning_rate = col("learning_rate")
    return (
        deduplicate_reports(reports)
        .groupBy("run_id", "epoch", "round_no")
        .agg(
            count_distinct("worker_no").alias("workers"),
            count("*").alias("minibatches"),
            F.sum("examples").alias("examples"),
            count_if(~is_finite(col("score"))).alias("bad_scores"),
            weighted_mean_loss().alias("loss"),
            F.max(when(is_finite(learning_rate), learning_rate)).alias("learning_rate"),
            elapsed_ms().alias("elapsed_ms"),
        )
    )


def summarize_epochs(reports: DataFrame) -> DataFrame:
    """Return each epoch's time, throughput and loss, and whether it improved its run's best loss."""
    epochs = (
        deduplicate_reports(reports)
        .groupBy("run_id", "epoch")
        .agg(
            F.sum("examples").alias("examples"),
            weighted_mean_loss().alias("loss"),
            elapsed_ms().alias("elapsed_ms"),
        )
    )
    elapsed = col("elapsed_ms")
    run_window = Window.partitionBy("run_id").orderBy("epoch")
    preceding_epochs = run_window.rowsBetween(Window.unboundedPreceding, -1)
    throughput = when(elapsed > 0, 1000.0 * col("examples") / elapsed)
    improved = F.round("loss", 9) < F.round("best_before", 9)
    return (
        epochs.withColumn("examples_per_second", throughput)
        .withColumn("best_before", F.min("loss").over(preceding_epochs))
        .withColumn("improved", coalesce(improved, lit(False)))
    )


def summarize_worker_times(reports: DataFrame) -> DataFrame:
    """Return each worker's busy time, wait time, rounds as the slowest worker and peak memory."""
    per_worker = (
        deduplicate_reports(
            reports.select(*REPORT_KEY, "round_no", "duration_ms", "memory.*")
        )
        .groupBy("run_id", "round_no", "worker_no")
        .agg(
            coalesce(F.sum("duration_ms"), lit(0)).alias("own_ms"),
            F.max("heap_bytes").alias("heap_bytes"),
            F.max("native_bytes").alias("native_bytes"),
        )
    )
    round_durations = per_worker.groupBy("run_id", "round_no").agg(
        F.max("own_ms").alias("longest_ms")
    )
    wait_ms = col("longest_ms") - col("own_ms")
    return (
        per_worker.join(prepare_for_skew_join(round_durations), ["run_id", "round_no"])
        .groupBy("run_id", "worker_no")
        .agg(
            count("*").alias("rounds"),
            F.sum("own_ms").alias("busy_ms"),
            F.sum(wait_ms).alias("wait_ms"),
            count_if(wait_ms == 0).alias("rounds_slowest"),
            F.max("heap_bytes").alias("peak_heap_bytes"),
            F.max("native_bytes").alias("peak_native_bytes"),
        )
    )


def estimate_step_time_quantiles(
    reports: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return each run's count of timed minibatches and their approximate duration percentiles."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("duration_ms", probabilities, QUANTILE_ACCURACY)
    return (
        deduplicate_reports(reports.dropna(subset="duration_ms"))
        .groupBy("run_id")
        .agg(
            count("*").alias("minibatches"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
