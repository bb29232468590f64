"""How the rows of a DataFrame reach a network inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordahead.functions.batches import list_lengths, to_matrix
from wordahead.models.lstm import Sequences
from wordahead.operators.embeddings import EmbeddingMatrix, TokenVectors

INPUT_COLUMNS = ("context", "vectors", "features")
TARGET_COLUMNS = ("target", "label")


@dataclass(frozen=True)
class BatchReader:
    """Reads a batch's inputs and targets, turning tokens into vectors if it has a ``matrix``."""

    matrix: Broadcast[EmbeddingMatrix] | None = None

    def inputs(self, batch: pa.RecordBatch) -> Sequences:
        if "context" in batch.schema.names:
            tokens = batch["context"].flatten().to_numpy()
            return Sequences.consecutive(
                self._embedded(tokens), list_lengths(batch["context"])
            )
        if "vectors" in batch.schema.names:
            vectors = batch["vectors"]
            return Sequences.consecutive(
                to_matrix(vectors.flatten()), list_lengths(vectors)
            )
        # Features list one dimension after the other, and the LSTM wants one step after the other.
        dimensions = batch["features"].flatten()
        width = len(dimensions) // batch.num_rows
        columns = [
            dimensions.take(np.arange(d, len(dimensions), width)).flatten().to_numpy()
            for d in range(width)
        ]
        return Sequences.consecutive(
            np.stack(columns, axis=1), list_lengths(dimensions)[::width]
        )

    def targets(self, batch: pa.RecordBatch) -> np.ndarray:
        if "label" in batch.schema.names:
            return to_matrix(batch["label"])
        return self._embedded(batch["target"].to_numpy())

    def _embedded(self, tokens: np.ndarray) -> np.ndarray:
        return tokens if self.matrix is None else self.matrix.value[tokens]


@dataclass(frozen=True)
class Feed:
    """Rows for a network: tokens in ``context`` and ``target``, or ``features`` and ``label``."""

    rows: DataFrame
    reader: BatchReader = BatchReader()

    @classmethod
    def through(cls, vectors: TokenVectors, rows: DataFrame) -> "Feed":
        """Feed tokens to a vector model.

        If the vectors fit in a task, the rows stay narrow and are embedded at the last moment.
        Otherwise the vectors are joined on.
        """
        if vectors.fits:
            return cls(rows, BatchReader(vectors.matrix))
        rows = vectors.embed_sequences(rows.withColumnRenamed("context", "tokens"))
        if "target" in rows.columns:
            rows = vectors.lookup(rows, col("target"), "label")
        return cls(rows)

    @property
    def example_columns(self) -> list[str]:
        return [
            name for name in self.rows.columns if name in INPUT_COLUMNS + TARGET_COLUMNS
        ]

    def with_rows(self, rows: DataFrame) -> "Feed":
        return Feed(rows, self.reader)
