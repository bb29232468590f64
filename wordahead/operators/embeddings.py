"""Looking up pretrained vectors for tokens, whole sentences and training windows."""

from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from wordahead.functions.batches import (
    to_list_array,
    derive_columns,
    from_matrix,
    list_lengths,
    to_matrix,
)
from wordahead.operators.windows import (
    WINDOW_SIZE,
    all_tokens_in_range,
    window_item_columns,
)
from wordahead.runtime import broadcast, get_broadcast_limit, checkpoint

OnUnknown = Literal["error", "skip", "null"]


@dataclass(frozen=True)
class EmbeddingMatrix:
    """An in-memory embedding table for use on executors, sorted by token id."""

    token_ids: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.token_ids, tokens).clip(
            max=len(self.token_ids) - 1
        )
        unknown_mask = self.token_ids[indices] != tokens
        if unknown_mask.any():
            raise KeyError(f"no vector for token {tokens[unknown_mask][0]}")
        return self.vectors[indices]


class TokenVectors:
    """An embedding table ``(token_id, embedding)`` with one row per token and a fixed dimension.

    Table statistics are computed once. If the table ``fits`` under the broadcast limit, lookups
    avoid a shuffle. Otherwise they use sort-merge joins and rely on adaptive query execution to
    handle skew from frequent tokens.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("token_id", "embedding")
        width = array_size("embedding")
        self.size, min_width, self.width, *self._id_range = self.table.agg(
            count("*"), F.min(width), F.max(width), F.min("token_id"), F.max("token_id")
        ).first()
        if not self.width:
            raise ValueError("the pretrained vectors are absent")
        if min_width != self.width:
            raise ValueError(
                f"pretrained vectors have from {min_width} to {self.width} elements"
            )
        self.size_bytes = 8 * self.size * (self.width + 1)
        self.fits = self.size_bytes <= get_broadcast_limit(table.sparkSession)

    @cached_property
    def matrix(self) -> Broadcast[EmbeddingMatrix] | None:
        """The table as a broadcast variable for Python tasks, or None if it exceeds the limit."""
        if not self.fits:
            return None
        arrow_table = self.table.toArrow().sort_by("token_id")
        vectors = to_matrix(arrow_table["embedding"].combine_chunks())
        return broadcast(
            self.table.sparkSession,
            EmbeddingMatrix(arrow_table["token_id"].to_numpy(), vectors),
        )

    def lookup(
        self,
        df: DataFrame,
        token: Column,
        output_col: str,
        on_unknown: OnUnknown = "error",
    ) -> DataFrame:
        """Add the embedding of ``token`` as the column ``output_col``.

        ``on_unknown`` controls how a token without an embedding is handled: ``error`` fails the
        job, ``skip`` drops the row and ``null`` leaves the column null.
        """
        lookup_df = self.table.toDF("_token", output_col).hint(
            "broadcast" if self.fits else "merge"
        )
        join_type = "inner" if on_unknown == "skip" else "left"
        joined_df = df.join(lookup_df, token == col("_token"), join_type).drop("_token")
        if on_unknown != "error":
            return joined_df
        error_message = concat_ws(" ", lit("no vector for token"), token.cast("string"))
        return joined_df.withColumn(
            output_col, coalesce(output_col, raise_error(error_message))
        )

    def known_windows(
        self, windows: DataFrame, window_size: int = WINDOW_SIZE
    ) -> DataFrame:
        """Filter to windows whose ``context`` and ``target`` tokens all have an embedding."""
        min_token_id, max_token_id = self._id_range
        windows = windows.filter(
            all_tokens_in_range(min_token_id, max_token_id, window_size)
        )
        if max_token_id - min_token_id + 1 != self.size:
            for token in window_item_columns(window_size):
                windows = self.lookup(windows, token, "_vector", "skip").drop("_vector")
        return windows

    def embed_windows(
        self, windows: DataFrame, window_size: int = WINDOW_SIZE
    ) -> DataFrame:
        """Replace ``context`` and ``target`` with their embeddings, ``features`` and ``label``.

        ``features[d][t]`` is element ``d`` of the embedding of context token ``t``.
        """
        if window_size < 2:
            raise ValueError(f"window_size must be at least 2, not {window_size}")
        passthrough_columns = [
            name for name in windows.columns if name not in ("context", "target")
        ]
        step_columns = [f"_step_{step}" for step in range(window_size - 1)]
        for token, name in zip(
            window_item_columns(window_size), [*step_columns, "label"]
        ):
            windows = self.lookup(windows, token, name)
        # Use transform: unrolling every element would generate a method too large to JIT-compile.
        elements_sql = ", ".join(f"{name}[d]" for name in step_columns)
        features = expr(
            f"transform(sequence(0, {self.width - 1}), d -> array({elements_sql}))"
        )
        return windows.select(*passthrough_columns, features.alias("features"), "label")

    def embed_sequences(self, df: DataFrame) -> DataFrame:
        """Replace the ``tokens`` array with ``vectors``, one embedding per token, preserving order."""
        if not self.fits:
            return self._embed_sequences_by_join(df)
        matrix_bc = self.matrix

        def embed_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            tokens = batch["tokens"]
            vectors = from_matrix(
                matrix_bc.value[tokens.flatten().to_numpy(zero_copy_only=False)]
            )
            return [to_list_array(vectors, list_lengths(tokens), tokens.is_null())]

        vector_type = self.table.schema["embedding"].dataType.simpleString()
        return derive_columns(
            df, embed_batch, f"vectors array<{vector_type}>", dropped=["tokens"]
        )

    def _embed_sequences_by_join(self, df: DataFrame) -> DataFrame:
        # A surrogate key keeps duplicate rows distinct. Checkpoint so it survives executor loss.
        df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        exploded_df = df.select("_row", posexplode("tokens").alias("pos", "token_id"))
        sorted_by_pos = sort_array(collect_list(struct("pos", "embedding")))
        vectors_df = (
            self.lookup(exploded_df, col("token_id"), "embedding")
            .groupBy("_row")
            .agg(sorted_by_pos["embedding"].alias("vectors"))
        )
        vectors = when(array_size("tokens") == 0, array()).otherwise(col("vectors"))
        joined_df = df.join(vectors_df.hint("merge"), "_row", "left")
        return joined_df.withColumn("vectors", vectors).drop("_row", "tokens")
