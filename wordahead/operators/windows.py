"""Split text into lines, filter the lines to sentences, and build sliding windows over them.

None of these transformations shuffles, and each passes unused columns through unchanged.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, get, greatest, lit, posexplode

from wordahead.functions.text import (
    LINE_LENGTH_THRESHOLD,
    WORD_COUNT_THRESHOLD,
    is_sentence,
    split_lines,
    split_words,
    word_count,
)
from wordahead.functions.tokenizer import Tokenizer

# Four context words and the word that follows them.
WINDOW_SIZE = 5


def explode_lines(texts: DataFrame, column: str = "text") -> DataFrame:
    """Explode a text column into one row per ``line``, with a 0-based ``line_no``."""
    passthrough_cols = [name for name in texts.columns if name != column]
    lines = posexplode(split_lines(col(column))).alias("line_no", "line")
    return texts.select(*passthrough_cols, lines).withColumn(
        "line_no", col("line_no").cast("long")
    )


def filter_sentences(
    lines: DataFrame,
    length_threshold: int = LINE_LENGTH_THRESHOLD,
    word_count_threshold: int = WORD_COUNT_THRESHOLD,
) -> DataFrame:
    """Keep the rows whose ``line`` is long enough to train on."""
    return lines.filter(
        is_sentence(col("line"), length_threshold, word_count_threshold)
    )


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per ``word``."""
    return lines.withColumn("word", explode(split_words(col("line")))).drop("line")


def window_count(line: Column, window_size: int = WINDOW_SIZE) -> Column:
    """Return the number of windows in a line without building them."""
    return greatest(word_count(line) - (window_size - 1), lit(0))


def explode_sliding_windows(
    df: DataFrame, column: str, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Explode an array column into one ``(pos, context, target)`` row per sliding window.

    The target is the window's last item. Arrays that are null or shorter than ``window_size``
    produce no rows.
    """
    if window_size < 1:
        raise ValueError(f"window_size must be at least 1, not {window_size}")
    passthrough_cols = [name for name in df.columns if name != column]
    context_size = window_size - 1
    array_type = df.schema[column].dataType.simpleString()
    num_windows = f"greatest(array_size(`{column}`) - {context_size}, 0)"
    # Zipping shifted slices means the full array is not needed after the explode, so even a very
    # long line is never copied into each of its windows.
    slices = ", ".join(
        f"slice(`{column}`, {i + 1}, {num_windows})" for i in range(window_size)
    )
    context = ", ".join(f"_run.`{i}`" for i in range(context_size))
    return df.select(
        *passthrough_cols, expr(f"posexplode(arrays_zip({slices})) AS (pos, _run)")
    ).select(
        *passthrough_cols,
        expr("bigint(pos) AS pos"),
        expr(f"cast(array({context}) AS {array_type}) AS context"),
        expr(f"_run.`{context_size}` AS target"),
    )


def build_word_windows(lines: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Explode ``line`` into sliding windows of words."""
    return explode_sliding_windows(
        lines.withColumn("line", split_words(col("line"))), "line", window_size
    )


def build_token_windows(
    lines: DataFrame,
    tokenizer: Tokenizer,
    window_size: int = WINDOW_SIZE,
    vocab_size: int | None = None,
) -> DataFrame:
    """Explode ``line`` into sliding windows of tokens. Each word is tokenized once, not per window."""
    tokens = tokenizer.tokens(col("line"), vocab_size)
    return explode_sliding_windows(
        lines.withColumn("line", tokens), "line", window_size
    )


def window_item_columns(window_size: int = WINDOW_SIZE) -> list[Column]:
    """Return the columns for a window's context items, followed by its target."""
    return [*(get("context", i) for i in range(window_size - 1)), col("target")]


def all_tokens_in_range(
    min_id: int, max_id: int, window_size: int = WINDOW_SIZE
) -> Column:
    """Return whether all token ids in a window are between ``min_id`` and ``max_id``, inclusive."""
    return reduce(
        and_,
        (token.between(min_id, max_id) for token in window_item_columns(window_size)),
    )
