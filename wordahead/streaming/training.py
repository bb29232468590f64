"""Streaming metrics for training runs, and online model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, window
from pyspark.sql.streaming import DataStreamWriter

from wordahead.functions.vectors import is_finite
from wordahead.models.feeds import Feed
from wordahead.models.network import Network
from wordahead.models.settings import ONLINE_TOKEN_MODEL, TrainingSettings
from wordahead.models.training import Trainer
from wordahead.models.training_set import TrainingSet
from wordahead.operators.skew import drop_stream_duplicates
from wordahead.operators.telemetry import REPORT_KEY, weighted_mean_loss
from wordahead.sources.model_store import ModelStore
from wordahead.streaming.sinks import Sink


def loss_by_minute(reports: DataFrame) -> DataFrame:
    """Aggregate minibatches, examples, loss and a divergence flag per run and UTC minute."""
    is_diverged = col("score").isNotNull() & ~is_finite(col("score"))
    metrics_df = reports.select(*REPORT_KEY, "started_at", "examples", "score")
    return (
        drop_stream_duplicates(metrics_df, REPORT_KEY)
        .groupBy(
            "run_id", window("started_at", "1 minute")["start"].alias("minute_start")
        )
        .agg(
            count("*").alias("minibatches"),
            F.sum("examples").alias("examples"),
            weighted_mean_loss().alias("loss"),
            bool_or(is_diverged).alias("diverged"),
        )
    )


class ModelTrainingSink(Sink):
    """Trains a network on each micro-batch of examples and saves a model checkpoint per batch ID.

    On restart, training resumes from the latest checkpoint and skips any batch already saved.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        initial: Network,
        settings: TrainingSettings = ONLINE_TOKEN_MODEL,
    ):
        super().__init__(spark, output_path)
        self._initial, self._settings = initial, settings
        self._saves = ModelStore(spark, self.output)

    def network(self) -> Network:
        return self._saves.load() if self._saves.latest() else self._initial

    def examples_seen(self) -> int:
        return self._saves.details()["examples"] if self._saves.latest() else 0

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._train)

    def _train(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._saves:
            return
        with TrainingSet.shuffled(Feed(batch_df), self._settings) as training_set:
            network = Trainer(training_set, self._settings).fit(self.network())
        metadata = {"examples": self.examples_seen() + training_set.size}
        self._saves.save(network, details=metadata, number=batch_id)
