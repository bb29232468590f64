"""Batch inference and loss evaluation over a DataFrame of examples."""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    get,
    inline,
    lit,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from wordahead.functions.batches import (
    to_list_array,
    derive_columns,
    from_matrix,
    normalize_rows,
)
from wordahead.functions.tokenizer import FALLBACK_ID
from wordahead.functions.vectors import dot
from wordahead.models import lstm
from wordahead.models.feeds import INPUT_COLUMNS, BatchReader, Feed
from wordahead.models.network import Network
from wordahead.models.workspace import Workspace
from wordahead.runtime import broadcast, require_broadcastable

TOP_K = 5
ROWS_PER_BATCH = 384
LOGITS_PER_BATCH = 1 << 23
RANGE_PREFIX_LENGTH = 4

OUTPUT_TYPES = {
    "hidden": "array<double>",
    "loss": "double",
    "prediction": "array<double>",
    "embedded": "array<array<float>>",
    "predicted": "long",
    "probability": "double",
    "target_rank": "long",
    "top_tokens": "array<struct<token_id: long, probability: double>>",
}


def replace_unknown_tokens(tokens: Column, network: Network) -> Column:
    """Replace null and out-of-vocabulary ids in a token array with the fallback id."""
    max_token_id = network.architecture.vocab_size - 1
    return transform(
        tokens,
        lambda token: when(token.between(0, max_token_id), token).otherwise(
            FALLBACK_ID
        ),
    )


def share_network(spark: SparkSession, network: Network) -> Broadcast[Network]:
    """Broadcast a network. Its size depends only on its architecture, not on the data volume."""
    require_broadcastable(spark, network.weights.nbytes, "the network")
    return broadcast(spark, network)


def score(
    feed: Feed, network: Network, outputs: Sequence[str], precision: str = "float64"
) -> DataFrame:
    """Replace the feed's input column with the ``ForwardPass`` properties named in ``outputs``."""
    network_bc = share_network(feed.rows.sparkSession, network.astype(precision))
    reader = feed.reader

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        chunks = {name: [] for name in outputs}
        batch_size = get_scoring_batch_size(network_bc.value)
        workspace = Workspace(precision)
        for start in range(0, batch.num_rows, batch_size):
            forward = ForwardPass.of_batch(
                network_bc.value, reader, batch.slice(start, batch_size), workspace
            )
            for name in outputs:
                chunks[name].append(pa.array(getattr(forward, name)))
        return [pa.concat_arrays(chunks[name]) for name in outputs]

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return derive_columns(
        _sort_partitions_by_context(feed.rows),
        score_batch,
        schema,
        [*INPUT_COLUMNS, "label"],
    )


def mean_loss(feed: Feed, network: Network, precision: str = "float64") -> float | None:
    """Return the network's mean loss over all examples, or None if the feed is empty."""
    examples = feed.with_rows(feed.rows.select(feed.example_columns))
    return score(examples, network, ["loss"], precision).agg(avg("loss")).first()[0]


def compute_mean_losses(
    feed: Feed, networks: Sequence[Network]
) -> tuple[int, list[float | None]]:
    """Compute the example count and each network's mean loss in a single pass."""
    spark = feed.rows.sparkSession
    reader = feed.reader
    broadcasts = [
        share_network(spark, network.astype("float64")) for network in networks
    ]
    loss_columns = [f"loss_{index}" for index in range(len(broadcasts))]

    def compute_losses(network: Network, batch: pa.RecordBatch) -> np.ndarray:
        batch_size = get_scoring_batch_size(network)
        workspace = Workspace(network.weights.dtype)
        chunks = (
            batch.slice(start, batch_size)
            for start in range(0, batch.num_rows, batch_size)
        )
        forward_passes = (
            ForwardPass.of_batch(network, reader, chunk, workspace) for chunk in chunks
        )
        return np.concatenate([forward.loss for forward in forward_passes])

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [compute_losses(network_bc.value, batch) for network_bc in broadcasts]

    examples = _sort_partitions_by_context(feed.rows.select(feed.example_columns))
    schema = ", ".join(f"{name} double" for name in loss_columns)
    scored_df = derive_columns(examples, score_batch, schema, dropped=examples.columns)
    count, *means = scored_df.agg(F.count("*"), *map(avg, loss_columns)).first()
    return count, means


def compare_losses(feed: Feed, networks: Mapping[str, Network]) -> DataFrame:
    """Return ``(model_name, mean_loss, examples, constant_loss)`` per vector model, in one pass.

    ``constant_loss`` is a baseline: the loss of the best constant prediction.
    """
    spark = feed.rows.sparkSession
    reader = feed.reader
    broadcasts = [
        share_network(spark, network.astype("float64")) for network in networks.values()
    ]
    output_size = next(iter(networks.values())).architecture.output_size

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        inputs = reader.inputs(batch)
        labels = reader.targets(batch)
        losses = np.empty((batch.num_rows, len(broadcasts)))
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            for index, network_bc in enumerate(broadcasts):
                losses[rows, index] = ForwardPass(
                    network_bc.value, inputs[rows], labels[rows]
                ).loss
        return [from_matrix(losses), from_matrix(normalize_rows(labels))]

    def elementwise_mean(column: str, length: int) -> Column:
        return array(*(avg(col(column)[index]) for index in range(length)))

    examples = _sort_partitions_by_context(feed.rows.select(feed.example_columns))
    schema = "losses array<double>, direction array<double>"
    summary_df = derive_columns(
        examples, score_batch, schema, dropped=examples.columns
    ).agg(
        F.count("*").alias("examples"),
        lit(list(networks)).alias("model_name"),
        elementwise_mean("losses", len(networks)).alias("mean_loss"),
        elementwise_mean("direction", output_size).alias("direction"),
    )
    return summary_df.filter(col("examples") > 0).select(
        inline(arrays_zip("model_name", "mean_loss")),
        "examples",
        (0 - sqrt(dot(col("direction"), col("direction")))).alias("constant_loss"),
    )


def repartition_by_context(windows: DataFrame) -> DataFrame:
    """Repartition windows for ``score``, co-locating those with the same ``context`` prefix.

    This lets the computation for a common prefix be reused across the whole corpus. Adaptive query
    execution sizes the partitions and splits skewed prefixes across several tasks.
    """
    keyed_df = windows.withColumn("_start", F.hash(F.slice("context", 1, 2)))
    return keyed_df.hint("rebalance", "_start").drop("_start")


def range_partition_by_context(feed: Feed, num_partitions: int) -> Feed:
    """Range-partition examples evenly, co-locating those with the same ``context`` prefix.

    Unlike ``repartition_by_context``, this keeps full parallelism even if the data is small.
    A feed without token contexts is returned unchanged.
    """
    if "context" not in feed.rows.columns:
        return feed
    # The hash interleaves frequent and rare prefixes; the other keys split skewed prefixes.
    partition_keys = (
        F.hash(F.slice("context", 1, 2)),
        F.slice("context", 1, RANGE_PREFIX_LENGTH),
        "_origin",
    )
    examples = feed.rows.select(
        *feed.example_columns, spark_partition_id().alias("_origin")
    )
    return feed.with_rows(
        examples.repartitionByRange(num_partitions, *partition_keys).drop("_origin")
    )


def get_scoring_batch_size(network: Network) -> int:
    """Return the number of examples to score per forward pass."""
    return max(
        min(ROWS_PER_BATCH, LOGITS_PER_BATCH // network.architecture.output_size), 1
    )


def _sort_partitions_by_context(rows: DataFrame) -> DataFrame:
    """Sort each partition by context, so that common prefixes are computed once."""
    if "context" in rows.columns and not rows.isStreaming:
        return rows.sortWithinPartitions(get("context", 0), "context")
    return rows


class ForwardPass:
    """Results of a forward pass over a mini-batch. Each property is computed on demand."""

    def __init__(
        self,
        network: Network,
        inputs: lstm.Sequences,
        targets: np.ndarray | None = None,
        space: Workspace | None = None,
    ):
        self._network = network
        self._inputs = inputs
        self._targets = targets
        self._hidden = lstm.final_hidden(network, inputs, space)
        # Deduplicate consecutive examples with identical contexts so they share one output row.
        is_new_state = np.ones(len(inputs), bool)
        is_new_state[1:] = (self._hidden[1:] != self._hidden[:-1]).any(axis=1)
        self._outputs = lstm.compute_outputs(network, self._hidden[is_new_state])
        self._row = np.cumsum(is_new_state) - 1

    @classmethod
    def of_batch(
        cls,
        network: Network,
        reader: BatchReader,
        batch: pa.RecordBatch,
        space: Workspace,
    ) -> "ForwardPass":
        label_columns = {"target", "label"}.intersection(batch.schema.names)
        targets = reader.targets(batch) if label_columns else None
        return cls(network, reader.inputs(batch), targets, space)

    @property
    def hidden(self) -> pa.Array:
        """The LSTM's final hidden state."""
        return from_matrix(self._hidden.astype(np.float64))

    @property
    def prediction(self) -> pa.Array:
        """The output vector of a vector model."""
        return from_matrix(self._outputs[self._row].astype(np.float64))

    @property
    def loss(self) -> np.ndarray:
        """Negative cosine similarity for vector models, or cross-entropy for token models."""
        if not self._network.reads_tokens:
            return lstm.cosine_loss(self._outputs[self._row], self._targets)[0].astype(
                np.float64
            )
        target_logits = self._outputs[self._row, self._network.output_of(self._targets)]
        return (self._normaliser[self._row] - target_logits).clip(min=0)

    @property
    def embedded(self) -> pa.Array:
        """A token model's embedding layer output, indexed as ``[dimension][time_step]``."""
        inputs = self._inputs
        embeddings = self._network["embedding"]
        matrices = [
            embeddings[inputs.items[start : start + length]].T.ravel()
            for start, length in zip(inputs.starts, inputs.lengths)
        ]
        values = np.concatenate(matrices, dtype=np.float32)
        embedding_dim = embeddings.shape[1]
        dimensions = to_list_array(values, np.repeat(inputs.lengths, embedding_dim))
        return to_list_array(dimensions, np.full(len(inputs), embedding_dim))

    @property
    def predicted(self) -> np.ndarray:
        """The most probable token, with ties broken by lowest id."""
        return self._network.token_of(self._outputs.argmax(axis=1))[self._row]

    @property
    def probability(self) -> np.ndarray:
        """The probability of the ``predicted`` token."""
        return np.exp(self._outputs.max(axis=1) - self._normaliser)[self._row]

    @property
    def target_rank(self) -> np.ndarray:
        """The target's 1-based rank by descending probability, with ties broken by lowest id."""
        ranks = np.ones(len(self._row), np.int64)
        for index, target in enumerate(self._network.output_of(self._targets).tolist()):
            logits = self._outputs[self._row[index]]
            lower_ids_ahead = np.count_nonzero(logits[:target] >= logits[target])
            ranks[index] += lower_ids_ahead + np.count_nonzero(
                logits[target:] > logits[target]
            )
        return ranks

    @property
    def top_tokens(self) -> pa.Array:
        """The top-k tokens and their probabilities, in descending order of probability."""
        logits = self._outputs.copy()
        rows = np.arange(len(self._outputs))
        k = min(TOP_K, logits.shape[1])
        top_indices = np.empty((len(rows), k), np.int64)
        top_probs = np.empty((len(rows), k))
        for rank in range(k):
            top_indices[:, rank] = logits.argmax(axis=1)
            top_probs[:, rank] = np.exp(
                logits[rows, top_indices[:, rank]] - self._normaliser
            )
            logits[rows, top_indices[:, rank]] = -np.inf
        fields = [
            self._network.token_of(top_indices)[self._row].ravel(),
            top_probs[self._row].ravel(),
        ]
        predictions = pa.StructArray.from_arrays(
            fields, names=["token_id", "probability"]
        )
        return to_list_array(predictions, np.full(len(self._row), k))

    @cached_property
    def _normaliser(self) -> np.ndarray:
        return lstm.log_sum_exp(self._outputs).astype(np.float64)
