"""Schemas and readers for the Parquet tables, and the tokenizer, vectors and models they store."""

from functools import cached_property, partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordahead.functions.tokenizer import Tokenizer
from wordahead.models.feeds import Feed
from wordahead.models.generation import build_prompt_contexts
from wordahead.models.network import Network
from wordahead.models.scoring import replace_unknown_tokens
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.examples import ExampleBuilder
from wordahead.operators.neighbors import CosineSearch
from wordahead.operators.windows import filter_sentences, explode_sliding_windows
from wordahead.runtime import run_concurrently, new_scratch_dir
from wordahead.sources.filesystem import Location
from wordahead.sources.model_store import load_network
from wordahead.sources.text_files import TextFolder, restore_files

SCHEMAS = {
    "book_lines": "book_id long, line_no long, line string, sent_at timestamp",
    "bpe_ranks": "token_id long, piece binary",
    "dataset_specs": (
        "dataset string, input_directory string, train_filename string, file_paths array<string>"
    ),
    "documents": "doc_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "model_weights": "model_name string, tensor string, row_no int, vals array<float>",
    "neighbor_requests": (
        "request_id long, token_id long, query_vector array<double>, k int, sent_at timestamp"
    ),
    "prompts": "prompt_id long, prompt string, sent_at timestamp",
    "text_files": "file_path string, content binary, modified_at timestamp",
    "token_sentences": "sentence_id long, tokens array<long>, sent_at timestamp",
    "token_vectors": "token_id long, embedding array<float>",
    "training_stats": (
        "run_id long, worker_no int, iteration long, epoch int, round_no int, examples int, "
        "score double, learning_rate double, started_at timestamp, duration_ms long, "
        "memory struct<heap_bytes: long, native_bytes: long>"
    ),
    "word_probes": (
        "probe_id long, suite string, word_a string, word_b string, word_c string, word_d string, "
        "rating double"
    ),
    "worker_weights": (
        "run_id long, round_no int, worker_no int, tensor string, row_no int, examples int, "
        "vals array<float>"
    ),
}
ROW_GROUP_BYTES = 128 << 20
SPLIT_SIZE_BYTES = 2 << 20


class Tables:
    """Reads tables from ``<tables_dir>/<name>.parquet``, which may be a file or a directory.

    ``text`` is an optional directory of raw text files that overrides the ``text_files`` snapshot.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, text: str | None = None):
        self.spark = spark
        self.folder = tables_dir
        self._text = text

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(str(self._location(name)))

    def spread(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """Repartition a table, or ``rows`` derived from it, to parallelize expensive per-row work.

        Only tables too small to have one row group per core are repartitioned. Larger tables are
        returned unchanged, so the shuffle is always small.
        """
        rows = self.read(name) if rows is None else rows
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = self._location(name).total_bytes()
        return (
            rows.repartition(num_cores)
            if size_bytes < num_cores * ROW_GROUP_BYTES
            else rows
        )

    def in_portions(self, name: str, rows: DataFrame) -> DataFrame:
        """Split a table's ``rows`` into small partitions to limit per-task memory usage."""
        num_partitions = self._location(name).total_bytes() // SPLIT_SIZE_BYTES
        return rows.repartition(
            max(num_partitions, self.spark.sparkContext.defaultParallelism)
        )

    def sentences(self) -> DataFrame:
        """Return ``(book_id, line_no, line)`` for the book lines long enough to train on."""
        return filter_sentences(self.spread("book_lines")).drop("sent_at")

    def contexts(self, network: Network) -> DataFrame:
        """Return ``(prompt_id, context)`` with each prompt encoded as input for ``network``."""
        contexts = build_prompt_contexts(self.read("prompts"), self.tokenizer, network)
        return self.spread("prompts", contexts)

    def token_model_sentences(self) -> DataFrame:
        """Return ``(sentence_id, tokens)``, replacing tokens unknown to the token model."""
        tokens = replace_unknown_tokens(col("tokens"), self.token_model).alias("tokens")
        return self.read("token_sentences").select("sentence_id", tokens)

    def vector_model_examples(self) -> Feed:
        """Return the ``token_sentences`` windows in which every token has a pretrained vector."""
        windows = explode_sliding_windows(
            self.read("token_sentences").drop("sent_at"), "tokens"
        )
        valid_windows = self.vectors.known_windows(windows)
        return Feed.through(self.vectors, self.spread("token_sentences", valid_windows))

    def load(self, *properties: str) -> "Tables":
        """Preload the named cached properties concurrently instead of lazily on first access."""
        run_concurrently(
            self.spark, *(partial(attrgetter(name), self) for name in properties)
        )
        return self

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(self.read("bpe_ranks"))

    @cached_property
    def vectors(self) -> TokenVectors:
        return TokenVectors(self.read("token_vectors"))

    @cached_property
    def example_builder(self) -> ExampleBuilder:
        self.load("tokenizer", "vectors")
        return ExampleBuilder(self.tokenizer, self.vectors)

    @cached_property
    def search(self) -> CosineSearch:
        return CosineSearch(self.read("token_vectors"))

    @cached_property
    def vector_model(self) -> Network:
        return load_network(self.read("model_weights"), "next_embedding")

    @cached_property
    def token_model(self) -> Network:
        return load_network(self.read("model_weights"), "next_token")

    @cached_property
    def text_folder(self) -> TextFolder:
        """The ``text`` directory if set, else the snapshot restored to shared scratch storage."""
        if self._text:
            return TextFolder(self.spark, self._text)
        return restore_files(
            self.spread("text_files"), new_scratch_dir(self.spark, "text")
        )

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet").require(
            f"table {name}"
        )
