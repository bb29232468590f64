"""Jobs that compute word and token statistics over the book sentences."""

from pyspark.sql import DataFrame, SparkSession

from wordahead.operators import vocabulary
from wordahead.operators.windows import filter_sentences, build_token_windows
from wordahead.runtime import new_scratch_dir
from wordahead.sources.exports import export_csv
from wordahead.plans.tables import Tables


def vocabulary_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each word's token IDs and frequency to CSV and read the result back."""
    tables = Tables(spark, tables_dir)
    vocab_df = vocabulary.build_encoded_vocabulary(tables.sentences(), tables.tokenizer)
    return export_csv(vocab_df, new_scratch_dir(spark, "vocabulary"))


def token_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct words per token. Words collide because only their first token ID is kept."""
    tables = Tables(spark, tables_dir)
    return vocabulary.count_words_per_token(tables.sentences(), tables.tokenizer)


def tokenizer_loss_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each book's encoding is lost by truncating words to one token."""
    tables = Tables(spark, tables_dir)
    return vocabulary.summarize_tokenizer_loss(
        tables.sentences(), tables.tokenizer, "book_id"
    )


def token_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return token bigram counts and transition probabilities."""
    tables = Tables(spark, tables_dir)
    return vocabulary.count_token_bigrams(tables.sentences(), tables.tokenizer)


def context_size_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the best achievable accuracy and loss for context sizes of 0 to 4 tokens."""
    tables = Tables(spark, tables_dir)
    lines_df = filter_sentences(tables.read("book_lines")).select("line")
    windows_df = build_token_windows(
        tables.in_portions("book_lines", lines_df), tables.tokenizer
    )
    return vocabulary.compute_context_baselines(windows_df)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct word and token counts per book and across all books."""
    tables = Tables(spark, tables_dir)
    return vocabulary.estimate_vocabulary_size(
        tables.sentences(), tables.tokenizer, "book_id"
    )


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find words that make up more than 0.1% of the text without counting the full vocabulary."""
    return vocabulary.find_frequent_words(Tables(spark, tables_dir).sentences())
