"""Build, number, batch and validate training examples from lines of text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    try_divide,
    when,
)

from wordahead.functions.text import is_sentence, word_count
from wordahead.functions.tokenizer import Tokenizer
from wordahead.functions.vectors import integer_divide
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.numbering import with_running_total
from wordahead.operators.windows import (
    WINDOW_SIZE,
    filter_sentences,
    build_token_windows,
    window_count,
)

NUM_SHARDS = 8
EMBEDDING_DIM = 10
FLOAT_BYTES = 4


@dataclass(frozen=True)
class ExampleBuilder:
    """Builds training examples that pair context word embeddings with the next word's embedding."""

    tokenizer: Tokenizer
    vectors: TokenVectors
    window_size: int = WINDOW_SIZE

    def embed(self, lines: DataFrame) -> DataFrame:
        """Explode ``line`` into ``(pos, features, label)`` per window, without filtering short lines."""
        windows = build_token_windows(lines, self.tokenizer, self.window_size)
        return self.vectors.embed_windows(windows, self.window_size)

    def build(self, lines: DataFrame) -> DataFrame:
        """Build examples from the lines that are long enough to train on."""
        return self.embed(filter_sentences(lines))

    def build_numbered(
        self, lines: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``build``, but add ``example_no``, a 0-based index within each group."""
        windows = self._numbered_windows(self._placed(lines, order_by, group_by)).drop(
            "total"
        )
        return self.vectors.embed_windows(windows, self.window_size)

    def build_sharded(
        self,
        lines: DataFrame,
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
        num_shards: int = NUM_SHARDS,
    ) -> DataFrame:
        """Like ``build``, but add ``shard``, which splits each group into equal contiguous ranges."""
        return self.shard(self._placed(lines, order_by, group_by), num_shards)

    def shard(
        self, lines_with_offsets: DataFrame, num_shards: int = NUM_SHARDS
    ) -> DataFrame:
        """Like ``build_sharded``, for lines that already have ``before`` and ``total`` columns.

        ``before`` is the line's example offset and ``total`` is its group's example count.
        Examples preserve the order of their lines.
        """
        shard = integer_divide(
            col("example_no"), examples_per_shard(col("total"), num_shards)
        )
        windows = (
            self._numbered_windows(filter_sentences(lines_with_offsets))
            .withColumn("shard", shard)
            .drop("example_no", "total")
        )
        return self.vectors.embed_windows(windows, self.window_size)

    def _placed(
        self, lines: DataFrame, order_by: Sequence[str], group_by: Sequence[str]
    ) -> DataFrame:
        # Compute offsets from window counts before exploding the lines, so that the shuffle moves
        # the text rather than the much larger examples.
        num_windows = window_count(col("line"), self.window_size)
        return with_running_total(
            filter_sentences(lines), order_by, num_windows, group_by
        )

    def _numbered_windows(self, lines_with_offsets: DataFrame) -> DataFrame:
        windows = build_token_windows(
            lines_with_offsets, self.tokenizer, self.window_size
        )
        return windows.withColumn("example_no", col("before") + col("pos")).drop(
            "before"
        )


def example_count(line: Column, window_size: int = WINDOW_SIZE) -> Column:
    """Return the number of examples a line yields, or 0 if it is too short to train on."""
    return when(is_sentence(line), window_count(line, window_size)).otherwise(0)


def examples_per_shard(total: Column, num_shards: int = NUM_SHARDS) -> Column:
    """Return the number of examples per shard. Any remainder overflows into additional shards."""
    if num_shards < 1:
        raise ValueError(f"num_shards must be at least 1, not {num_shards}")
    return greatest(integer_divide(total, num_shards), lit(1))


def compute_batch_bounds(
    lines: DataFrame,
    key_columns: Sequence[str],
    num_shards: int = NUM_SHARDS,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Compute the bounds of equal contiguous batches, ordering by ``key_columns`` and position.

    Returns one row per batch with its ``batch_no``, its number of ``examples``, and the key and
    position of its first and last example. Lines with the same key are counted once. The examples
    themselves are never materialized.
    """
    num_windows = window_count(col("line"), window_size).alias("windows")
    counts_df = (
        filter_sentences(lines)
        .select(*key_columns, num_windows)
        .filter(col("windows") > 0)
        .distinct()
    )
    offsets_df = with_running_total(counts_df, key_columns, col("windows"))

    batch_size = examples_per_shard(col("total"), num_shards)
    offset = col("before")
    batch_no = col("batch_no")
    batches = sequence(
        integer_divide(offset, batch_size),
        integer_divide(offset + col("windows") - 1, batch_size),
    )
    num_examples = least(batch_size, col("total") - batch_no * batch_size)
    bounds_df = offsets_df.withColumn("batch_no", explode(batches)).select(
        *key_columns,
        "windows",
        "batch_no",
        num_examples.alias("examples"),
        (batch_no * batch_size - offset).alias("first_pos"),
        (batch_no * batch_size + num_examples - 1 - offset).alias("last_pos"),
    )
    contains_bound = {
        "first": col("first_pos") >= 0,
        "last": col("last_pos") < col("windows"),
    }
    return (
        bounds_df.filter(contains_bound["first"] | contains_bound["last"])
        .groupBy("batch_no", "examples")
        .agg(
            *(
                F.max(when(contains_bound[bound], col(source))).alias(f"{bound}_{name}")
                for bound in contains_bound
                for name, source in zip(
                    [*key_columns, "pos"], [*key_columns, f"{bound}_pos"]
                )
            )
        )
    )


def summarize_example_yield(
    lines: DataFrame,
    group_by: Sequence[str | Column],
    window_size: int = WINDOW_SIZE,
    embedding_dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Count total lines, retained lines and examples per group, with text and example byte sizes."""
    line = col("line")
    num_words = when(is_sentence(line), word_count(line)).otherwise(0)
    example_bytes = col("examples") * (window_size * embedding_dim * FLOAT_BYTES)
    return (
        lines.withColumn("words", num_words)
        .groupBy(*group_by)
        .agg(
            count("*").alias("lines"),
            count_if(col("words") > 0).alias("kept_lines"),
            F.sum("words").alias("kept_words"),
            F.sum(greatest(col("words") - (window_size - 1), lit(0))).alias("examples"),
            coalesce(F.sum(octet_length(line)), lit(0)).alias("text_bytes"),
        )
        .withColumn("example_bytes", example_bytes)
        .withColumn("growth", try_divide("example_bytes", "text_bytes"))
    )


def validate_examples(
    examples: DataFrame,
    window_size: int = WINDOW_SIZE,
    embedding_dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Add ``time_steps`` and a ``status`` of ``ok``, ``no_label`` or ``bad_shape``."""
    has_valid_shape = (array_size("features") == embedding_dim) & (
        array_size("label") == embedding_dim
    )
    for dimension in range(embedding_dim):
        has_valid_shape &= array_size(get("features", dimension)) == window_size - 1
    status = when(col("label").isNull(), "no_label").when(has_valid_shape, "ok")
    return examples.withColumns(
        {
            "time_steps": array_size(get("features", 0)),
            "status": status.otherwise("bad_shape"),
        }
    )
