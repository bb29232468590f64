"""Streaming jobs, run as backfills over the stored tables.

Each table is replayed as a series of deliveries. The streaming query stops after each delivery
and restarts from its checkpoint, as it would if a scheduler triggered it periodically.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordahead.models.feeds import Feed
from wordahead.models.recipes import sentence_examples
from wordahead.models.scoring import replace_unknown_tokens, mean_loss
from wordahead.plans.token_training import with_losses
from wordahead.runtime import run_concurrently, new_scratch_dir
from wordahead.sources.filesystem import Location
from wordahead.sources.model_store import network_to_weights_df
from wordahead.plans.tables import Tables
from wordahead.sources.text_files import TextFolder, restore_files
from wordahead.streaming import corpus, serving, training
from wordahead.streaming.replay import (
    DEFAULT_NUM_DELIVERIES,
    assign_delivery_number,
    replay_as_stream,
)
from wordahead.streaming.sinks import AppendSink, ForeachBatchSink, Sink, UpsertSink


def stream_examples_from_folder(
    spark: SparkSession, tables_dir: str, deliveries: int = 3
) -> DataFrame:
    """Watch a directory for incoming text files and write each new file's examples."""
    tables = Tables(spark, tables_dir)
    files = tables.read("text_files")
    input_dir = new_scratch_dir(spark, "watched")
    Location(spark, input_dir).make_folder()
    source = TextFolder(spark, input_dir)
    builder = tables.example_builder
    delivery_col = assign_delivery_number(files, deliveries)
    sink = corpus.create_example_sink(source, builder, _address(spark))
    for delivery_no in range(deliveries):
        restore_files(
            tables.spread("text_files", files.filter(delivery_col == delivery_no)),
            input_dir,
        )
        sink.catch_up(corpus.read_file_stream(source))
    return sink.read()


def stream_line_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the next-word windows of incoming book lines, deduplicating redelivered lines."""
    sink = AppendSink(spark, _address(spark))
    _backfill(
        Tables(spark, tables_dir).read("book_lines"), corpus.first_sight_windows, sink
    )
    return sink.read()


def stream_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each word's token ID and running frequency as book lines arrive."""
    tables = Tables(spark, tables_dir)
    sink = UpsertSink(spark, _address(spark), key=["word"])
    count_words = partial(corpus.running_vocabulary, tokenizer=tables.tokenizer)
    _backfill(tables.read("book_lines"), count_words, sink)
    return sink.read()


def stream_corpus_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert hourly counts of ingested lines, retained lines and training examples."""
    sink = UpsertSink(spark, _address(spark), key=["hour_start"])
    _backfill(Tables(spark, tables_dir).read("book_lines"), corpus.hourly_intake, sink)
    return sink.read()


def stream_training_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each run's loss in one-minute windows and flag the windows where it diverges."""
    sink = UpsertSink(spark, _address(spark), key=["run_id", "minute_start"])
    _backfill(
        Tables(spark, tables_dir).read("training_stats"), training.loss_by_minute, sink
    )
    return sink.read()


def stream_nearest_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve nearest-neighbor requests as they arrive and flag the invalid ones."""
    tables = Tables(spark, tables_dir).load("vectors", "search")
    process_batch = partial(
        serving.answer_requests, vectors=tables.vectors, search=tables.search
    )
    sink = ForeachBatchSink(spark, _address(spark), process_batch)
    _backfill(tables.read("neighbor_requests"), lambda requests: requests, sink)
    return sink.read()


def stream_next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the next word of prompts as they arrive."""
    tables = Tables(spark, tables_dir).load("tokenizer", "token_model")
    predict = partial(
        serving.answer_prompts,
        tokenizer=tables.tokenizer,
        network=tables.token_model,
        ranks=tables.tokenizer.broadcast_ranks,
    )
    sink = AppendSink(spark, _address(spark))
    _backfill(tables.read("prompts"), predict, sink)
    return sink.read()


def stream_fit_sentences(
    spark: SparkSession, tables_dir: str, deliveries: int = 3
) -> DataFrame:
    """Train the stored token model once on each incoming sentence and return the new weights."""
    tables = Tables(spark, tables_dir)
    initial_model = tables.token_model
    in_vocab_tokens = replace_unknown_tokens(col("tokens"), initial_model)
    sink = training.ModelTrainingSink(spark, _address(spark), initial_model)
    _backfill(
        tables.read("token_sentences"),
        lambda sentences: sentence_examples(
            sentences.withColumn("tokens", in_vocab_tokens)
        ),
        sink,
        deliveries,
    )
    sentences = tables.spread("token_sentences", tables.token_model_sentences())
    trained_model = sink.network()
    examples = Feed(sentence_examples(sentences))
    losses = run_concurrently(
        spark,
        *(
            partial(mean_loss, examples, model)
            for model in (initial_model, trained_model)
        )
    )
    return with_losses(
        network_to_weights_df(spark, trained_model),
        "sentences",
        sink.examples_seen(),
        *losses
    )


def _backfill(
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: Sink,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    for stream in replay_as_stream(source_df, deliveries):
        sink.catch_up(transform(stream))


def _address(spark: SparkSession) -> str:
    return new_scratch_dir(spark, "stream")
