"""Streaming sinks that write to tables with exactly-once semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordahead.runtime import create_empty_df, get_parallelism
from wordahead.sources.commits import TransactionalTableStore

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
BATCHES_PER_COMPACTION = 16


class Sink(ABC):
    """Base sink that writes a stream to a directory and checkpoints to a hidden subdirectory."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output = str(output_path)
        self._progress = f"{output_path}/_progress"
        self._stream: DataFrame | None = None

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        self._stream = stream
        writer = self._writer(stream).option("checkpointLocation", self._progress)
        with stream_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with stream_defaults(self.spark):
            self.start(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self._stream.schema)


class AppendSink(Sink):
    """Appends a stream's rows using Spark's built-in Parquet sink."""

    def read(self) -> DataFrame:
        if self._stream is None:
            return self.spark.read.parquet(self.output)
        return self.spark.read.schema(self._stream.schema).parquet(self.output)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", self.output)


class ForeachBatchSink(Sink):
    """Transforms and appends each micro-batch, for operations that streaming does not support."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        job: Callable[[DataFrame], DataFrame],
        table: str = "rows",
    ):
        super().__init__(spark, output_path)
        self._job, self._table, self._folder = (
            job,
            table,
            TransactionalTableStore(spark, self.output),
        )

    def read(self) -> DataFrame:
        if not self._folder.latest():
            return self._job(self._no_rows())
        return self._folder.read(self._table)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._folder.commit({self._table: self._job(batch_df)}, number=batch_id)


class UpsertSink(Sink):
    """Upserts the output of a streaming aggregation, keeping the latest row for each key.

    Each micro-batch writes only its updated rows. The table is compacted every
    ``batches_per_compaction`` batches, which bounds the amount of data merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        key: Sequence[str],
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        super().__init__(spark, output_path)
        self._key = list(key)
        self._batches_per_compaction = batches_per_compaction
        self._folder = TransactionalTableStore(spark, self.output)

    def read(self) -> DataFrame:
        if not self._folder.latest():
            return self._no_rows()
        return self._newest(self._folder.read("rows")).drop("batch_id")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._folder:
            # Already committed, but Spark must still execute the batch to rebuild its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        should_compact = batch_id > 0 and batch_id % self._batches_per_compaction == 0
        if should_compact:
            output_df = self._newest(output_df.unionByName(self._folder.read("rows")))
        self._folder.commit(
            {"rows": output_df}, number=batch_id, replaces=should_compact
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self._key]
        latest_values = (max_by(name, "batch_id").alias(name) for name in value_cols)
        return df.groupBy(self._key).agg(*latest_values)


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set.

    These streams accept arbitrarily late data, so their state never expires. The RocksDB state
    store keeps it on disk instead of on the JVM heap.
    """
    defaults = {
        "spark.sql.shuffle.partitions": get_parallelism(spark),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
