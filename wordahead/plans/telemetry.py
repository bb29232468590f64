"""Jobs that analyze worker metrics and weights from previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from wordahead.operators import replicas, telemetry
from wordahead.runtime import materialize_to_scratch
from wordahead.plans.tables import Tables


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize each run's loss curve as a table with one point per averaging round."""
    curves = telemetry.compute_loss_curves(
        Tables(spark, tables_dir).read("training_stats")
    )
    return materialize_to_scratch(curves, "history")


def epoch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each epoch's duration, throughput, loss and whether the run was still improving."""
    return telemetry.summarize_epochs(Tables(spark, tables_dir).read("training_stats"))


def worker_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify stragglers and report each worker's peak memory usage."""
    return telemetry.summarize_worker_times(
        Tables(spark, tables_dir).read("training_stats")
    )


def approx_step_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of minibatch duration for each run."""
    return telemetry.estimate_step_time_quantiles(
        Tables(spark, tables_dir).read("training_stats")
    )


def average_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average the workers' weights into one model per run and averaging round."""
    return replicas.average_weights(Tables(spark, tables_dir).read("worker_weights"))


def replica_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each worker's drift from the mean weights to check averaging is frequent enough."""
    return replicas.compute_weight_drift(
        Tables(spark, tables_dir).read("worker_weights")
    )


def weight_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each tensor's magnitude and dispersion over a run to detect exploding weights."""
    return replicas.compute_tensor_statistics(
        Tables(spark, tables_dir).read("worker_weights")
    )
