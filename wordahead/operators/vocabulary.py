"""Word and token statistics for a corpus, including information lost to one token per word.

Functions that read text expect a ``line`` column and count every row, including duplicates.
Frequent words cause no skew, because each task partially aggregates its counts before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    call_function,
    col,
    count_if,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordahead.functions.text import split_words
from wordahead.functions.tokenizer import Tokenizer
from wordahead.operators.windows import WINDOW_SIZE, explode_words, build_token_windows

SKETCHES_PER_MERGE = 256


def count_word_frequencies(lines: DataFrame) -> DataFrame:
    """Return ``(word, frequency)`` for each distinct word."""
    words = explode_words(lines.select("line"))
    return words.groupBy("word").agg(F.count("*").alias("frequency"))


def build_encoded_vocabulary(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(word, token_id, token_ids, frequency)``, encoding each distinct word once."""
    encoded = count_word_frequencies(lines).withColumn(
        "token_ids", tokenizer.encoding(col("word"))
    )
    token_id = tokenizer.token_of(col("token_ids")).alias("token_id")
    return encoded.select("word", token_id, "token_ids", "frequency")


def count_words_per_token(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each token's occurrence count, distinct word count and most frequent word."""
    most_frequent = F.min(struct(-col("frequency"), "word"))
    return (
        count_word_frequencies(lines)
        .withColumn("token_id", tokenizer.token(col("word")))
        .groupBy("token_id")
        .agg(
            F.sum("frequency").alias("occurrences"),
            F.count("*").alias("distinct_words"),
            most_frequent["word"].alias("top_word"),
            (F.max("frequency") / F.sum("frequency")).alias("top_share"),
        )
    )


def summarize_tokenizer_loss(
    lines: DataFrame, tokenizer: Tokenizer, group_col: str
) -> DataFrame:
    """Count each group's words that are empty, mapped to the fallback id, truncated or intact."""
    words = explode_words(lines.select(group_col, "line"))
    encoded = words.select(group_col, tokenizer.encoding(col("word")).alias("ids"))
    length = array_size("ids")
    in_vocabulary = get("ids", 0) < tokenizer.vocab_size
    counts = encoded.groupBy(group_col).agg(
        F.count("*").alias("words"),
        count_if(length == 0).alias("empty_words"),
        count_if(~in_vocabulary).alias("capped_words"),
        count_if(in_vocabulary & (length > 1)).alias("cut_words"),
        count_if(in_vocabulary & (length == 1)).alias("whole_words"),
        F.sum(length).alias("full_ids"),
    )
    num_retained_ids = col("cut_words") + col("whole_words")
    return counts.withColumn("kept_share", try_divide(num_retained_ids, "full_ids"))


def count_token_bigrams(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each token bigram's count and its share of all bigrams with the same first token."""
    bigrams = (
        build_token_windows(lines.select("line"), tokenizer, window_size=2)
        .groupBy(
            col("context")[0].alias("token_id"), col("target").alias("next_token_id")
        )
        .agg(F.count("*").alias("pairs"))
    )
    # After aggregation, each window partition has at most one row per vocabulary token.
    token_total = F.sum("pairs").over(Window.partitionBy("token_id"))
    return bigrams.withColumn("share", col("pairs") / token_total)


def compute_context_baselines(
    windows: DataFrame, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return the accuracy and loss of a model that memorises the windows, per context length."""
    lag_columns = {
        f"back_{lag}": col("context")[window_size - 1 - lag]
        for lag in range(1, window_size)
    }
    context_size = col("context_size")
    count = col("windows")
    truncated_context = [
        when(context_size >= lag, col(name)).alias(name)
        for lag, name in enumerate(lag_columns, 1)
    ]
    per_target = (
        windows.withColumns(lag_columns)
        .groupBy(*lag_columns, "target")
        .agg(F.count("*").alias("windows"))
        .withColumn("context_size", explode(lit(list(range(window_size)))))
        .groupBy(context_size, *truncated_context, "target")
        .agg(F.sum(count).alias("windows"))
    )
    # Negative log-likelihood: the sum over targets of n * ln(N / n), where N is the sum of all n.
    nll = F.sum(count) * log(F.sum(count)) - F.sum(count * log(count))
    per_context = per_target.groupBy(context_size, *lag_columns).agg(
        F.sum(count).alias("windows"), F.max(count).alias("hits"), nll.alias("surprise")
    )
    return per_context.groupBy(context_size).agg(
        F.sum(count).alias("windows"),
        F.count("*").alias("contexts"),
        F.sum("hits").alias("best_hits"),
        (F.sum("hits") / F.sum(count)).alias("best_accuracy"),
        (F.sum("surprise") / F.sum(count)).alias("best_loss"),
    )


def estimate_vocabulary_size(
    lines: DataFrame, tokenizer: Tokenizer, group_col: str, precision_bits: int = 14
) -> DataFrame:
    """Return exact word counts and approximate distinct words and tokens, per group and in total.

    The total row, whose group is null, merges the groups' HyperLogLog sketches instead of
    rescanning the text. The default precision gives a standard error of 0.8%.
    """
    line = col("line")
    tokenized = lines.select(
        group_col,
        split_words(line).alias("word"),
        tokenizer.tokens(line).alias("token"),
    )
    sketches = (
        tokenized.select(group_col, inline(arrays_zip("word", "token")))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("words"),
            # Hash each word first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("word"), precision_bits).alias("word_sketch"),
            hll_sketch_agg("token", precision_bits).alias("token_sketch"),
        )
    )
    return sketches.rollup(group_col).agg(
        F.sum("words").alias("words"),
        hll_sketch_estimate(hll_union_agg("word_sketch")).alias("distinct_words"),
        hll_sketch_estimate(hll_union_agg("token_sketch")).alias("distinct_tokens"),
    )


def find_frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ``(word, frequency, total_words)`` for words with a share over ``1 / inverse_support``.

    Tasks build fixed-size frequent-items sketches, which are merged in two levels. Counts are never
    underestimated and are overestimated by less than half the threshold, so no word below half the
    threshold is returned.
    """
    max_items_tracked = lit(10 * inverse_support)
    k = lit(2 * inverse_support)
    sketch = call_function("approx_top_k_accumulate", col("word"), max_items_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        explode_words(lines.select("line"))
        .withColumn("merge_no", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("merge_no")
        .agg(sketch.alias("sketch"), F.count("*").alias("words"))
        # A constant key yields no rows for empty input; a global merge would fail on an empty sketch.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("words").alias("total_words"))
        .select(inline(top_k).alias("word", "frequency"), "total_words")
        .filter(col("frequency") * inverse_support > col("total_words"))
    )
