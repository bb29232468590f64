"""Streaming text ingestion: new files in watched directories, and incoming book lines.

These streams deliberately have no watermark. A line may arrive or be redelivered days late and
must produce the same result as if it had arrived on time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, window

from wordahead.functions.tokenizer import Tokenizer
from wordahead.operators.examples import ExampleBuilder, summarize_example_yield
from wordahead.operators.skew import drop_stream_duplicates
from wordahead.operators.windows import (
    WINDOW_SIZE,
    explode_words,
    filter_sentences,
    build_word_windows,
)
from wordahead.sources.text_files import TextFolder
from wordahead.streaming.sinks import ForeachBatchSink, stream_defaults


def read_file_stream(source: TextFolder) -> DataFrame:
    """Return a stream of ``(file_path, file_bytes)`` for new files anywhere under a directory.

    File contents are not read here; ``TextFolder.lines`` reads them for each micro-batch.
    """
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest one seen.
    reader = (
        source.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, maxFileAge="365000d")
    )
    with stream_defaults(source.spark):
        listing = reader.load(source.root)
    relative_path = substr("path", lit(len(source.root) + 2))
    return listing.select(
        relative_path.alias("file_path"), col("length").alias("file_bytes")
    )


def create_example_sink(
    source: TextFolder, builder: ExampleBuilder, output_path: str
) -> ForeachBatchSink:
    """Create a sink for ``read_file_stream`` that appends each file's training examples to a table."""
    return ForeachBatchSink(
        source.spark,
        output_path,
        lambda files: builder.build(source.lines(files)),
        table="examples",
    )


def first_sight_windows(lines: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Build word windows for each sentence after deduplicating on ``(book_id, line_no)``."""
    sentences = filter_sentences(lines.select("book_id", "line_no", "line"))
    return build_word_windows(
        drop_stream_duplicates(sentences, ["book_id", "line_no"]), window_size
    )


def running_vocabulary(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each word's token ID, running frequency, and earliest and latest ``sent_at``."""
    word_counts = (
        explode_words(filter_sentences(lines.select("line", "sent_at")))
        .groupBy("word")
        .agg(
            count("*").alias("frequency"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    token_id = tokenizer.token(col("word")).alias("token_id")
    return word_counts.select("word", token_id, "frequency", "first_seen", "last_seen")


def hourly_intake(lines: DataFrame) -> DataFrame:
    """Count input lines, retained lines and examples per UTC hour of ``sent_at``."""
    hourly_counts = summarize_example_yield(lines, [window("sent_at", "1 hour")])
    hour_start = col("window.start").alias("hour_start")
    return hourly_counts.select(hour_start, "lines", "kept_lines", "examples")
