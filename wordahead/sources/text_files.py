"""Read text files as numbered lines, using literal paths rather than glob patterns.

Spark's built-in text source takes a driver-side list of glob patterns, infers compression from each
file name and cannot number lines. Here the input files are listed in a DataFrame, so a manifest, a
processing log or a stream can select them. Large files are split into line-aligned chunks, tasks
read each chunk's bytes, and built-in expressions decode and split them. Only chunk metadata is
shuffled, never the text. For glob patterns and compressed files, see
``path_patterns``.
"""

import errno
import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    sequence,
    substr,
    substring,
    transform,
    when,
)

from wordahead.functions.batches import derive_columns, extend_schema
from wordahead.functions.text import decode_utf8, split_lines
from wordahead.runtime import (
    broadcast_if_small,
    create_local_df,
    materialize_to_scratch,
    distribute_package,
    get_parallelism,
)
from wordahead.sources.filesystem import Location
from wordahead.sources.task_files import FileSystems, split_uri

CHUNK_BYTES = 4 << 20
LOOKAHEAD_BYTES = 64 << 10
LISTING_BATCH_ROWS = 10_000
LISTING_DEPTH_PER_JOB = 3
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
LINE_ENDING_PATTERN = re.compile(rb"\r\n?|\n")
HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]")

WeightFunction = Callable[[Column], Column]


def file_lines(content: Column, is_first_chunk: Column | bool = True) -> Column:
    """Decode bytes into an array of lines, stripping any byte-order mark at the start of a file."""
    bom_length = len(BYTE_ORDER_MARK)
    has_bom = lit(is_first_chunk) & (
        substring(content, 1, bom_length) == lit(BYTE_ORDER_MARK)
    )
    without_bom = when(has_bom, substr(content, lit(bom_length + 1))).otherwise(content)
    # Bind the text to a lambda variable so it is decoded once, however often split_lines uses it.
    return transform(array(decode_utf8(without_bom)), split_lines)[0]


def is_readable(content: Column) -> Column:
    """Return whether the content was read successfully (is not null) and is valid UTF-8."""
    return coalesce(is_valid_utf8(content.cast("string")), lit(False))


def line_count(content: Column, is_first_chunk: Column | bool = True) -> Column:
    """Count the lines returned by ``file_lines``, or return 0 for null content."""
    return coalesce(array_size(file_lines(content, is_first_chunk)), lit(0)).cast(
        "long"
    )


class TextFileSource(ABC):
    """Base reader for files listed in a DataFrame, each located at ``prefix + file_path``."""

    def __init__(
        self, spark: SparkSession, prefix: str = "", chunk_bytes: int = CHUNK_BYTES
    ):
        distribute_package(spark)
        self.spark, self.chunk_bytes = spark, chunk_bytes
        self._prefix = prefix
        self._filesystems = FileSystems.of(spark)

    @abstractmethod
    def find(self, requested_files: DataFrame) -> DataFrame:
        """Return one ``(file_path, file_bytes)`` row for each requested file that exists."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the ``(file_path, file_bytes)`` files as ``(file_path, line_no, line)`` rows.

        Malformed UTF-8 is replaced with U+FFFD. A file that cannot be opened fails the job.
        """
        chunks = self._chunks(files)
        if (files.agg(F.max("file_bytes")).first()[0] or 0) <= self.chunk_bytes:
            return self.chunk_lines(
                chunks.withColumn("first_line_no", lit(0)).drop("file_bytes")
            )
        # A chunk's first line number depends only on the preceding chunks of its file, so
        # single-chunk files are read only once.
        non_final_chunks = chunks.filter(
            col("chunk_start") + self.chunk_bytes < col("file_bytes")
        )
        cumulative_window = Window.partitionBy("file_path").orderBy("chunk_start")
        offsets = self._measure(non_final_chunks, skip_unreadable=False).select(
            "file_path",
            (col("chunk_start") + self.chunk_bytes).alias("chunk_start"),
            F.sum("line_count").over(cumulative_window).alias("first_line_no"),
        )
        joined_df = chunks.join(
            broadcast_if_small(offsets), ["file_path", "chunk_start"], "left"
        )
        return self.chunk_lines(joined_df.fillna({"first_line_no": 0})).drop(
            "file_bytes"
        )

    def inspect(
        self, files: DataFrame, weigh: WeightFunction | None = None
    ) -> DataFrame:
        """Return ``(file_path, chunk_start, first_line_no, line_count, weight, readable)`` per chunk.

        ``weight`` is the sum of ``weigh`` over the chunk's lines, defaulting to 1 per line.
        ``readable`` is a file-level flag: the file can be opened and is entirely valid UTF-8.
        """
        file_window = Window.partitionBy("file_path")
        cumulative_window = file_window.orderBy("chunk_start")
        return self._measure(
            self._chunks(files), skip_unreadable=True, weigh=weigh
        ).select(
            "file_path",
            "chunk_start",
            (F.sum("line_count").over(cumulative_window) - col("line_count")).alias(
                "first_line_no"
            ),
            "line_count",
            "weight",
            bool_and("readable").over(file_window).alias("readable"),
        )

    def chunk_lines(self, chunks: DataFrame, repartition: bool = True) -> DataFrame:
        """Explode chunks, replacing ``chunk_start`` and ``first_line_no`` with ``line_no`` and ``line``.

        A chunk's lines stay contiguous and ordered. ``repartition`` balances chunks across tasks.
        """
        chunks = (
            chunks.repartition(get_parallelism(self.spark)) if repartition else chunks
        )
        other_cols = [
            name
            for name in chunks.columns
            if name not in ("chunk_start", "first_line_no")
        ]
        lines = file_lines(col("content"), col("chunk_start") == 0)
        return (
            self._fetch(chunks, skip_unreadable=False)
            .select(
                *other_cols, "first_line_no", posexplode(lines).alias("place", "line")
            )
            .select(
                *other_cols, expr("first_line_no + bigint(place) AS line_no"), "line"
            )
        )

    def _chunks(self, files: DataFrame) -> DataFrame:
        last_byte = greatest(col("file_bytes") - 1, lit(0))
        chunk_starts = sequence(lit(0), last_byte, lit(self.chunk_bytes))
        return files.select(
            "file_path", "file_bytes", explode(chunk_starts).alias("chunk_start")
        )

    def _measure(
        self,
        chunks: DataFrame,
        skip_unreadable: bool,
        weigh: WeightFunction | None = None,
    ) -> DataFrame:
        content = col("content")
        is_first_chunk = col("chunk_start") == 0
        weight = col("line_count")
        if weigh:
            lines = coalesce(file_lines(content, is_first_chunk), array())
            weight = aggregate(
                lines, lit(0).cast("long"), lambda acc, line: acc + weigh(line)
            )
        content_df = self._fetch(
            chunks.repartition(get_parallelism(self.spark)), skip_unreadable
        )
        return content_df.withColumn(
            "line_count", line_count(content, is_first_chunk)
        ).select(
            "file_path",
            "chunk_start",
            "line_count",
            weight.alias("weight"),
            is_readable(content).alias("readable"),
        )

    def _fetch(self, chunks: DataFrame, skip_unreadable: bool) -> DataFrame:
        prefix = self._prefix
        filesystems = self._filesystems
        chunk_bytes = self.chunk_bytes
        # Any other error may be transient, so let it fail the task and have Spark retry.
        skippable_errors = (
            (FileNotFoundError, PermissionError) if skip_unreadable else ()
        )

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                chunk_keys = zip(
                    batch["file_path"].to_pylist(), batch["chunk_start"].to_pylist()
                )
                for num_processed, (path, start) in enumerate(chunk_keys, 1):
                    filesystem, path = filesystems.open(prefix + path)
                    try:
                        with filesystem.open_input_file(path) as file:
                            contents.append(
                                _read_line_aligned_range(
                                    file, start, start + chunk_bytes
                                )
                            )
                            buffered_bytes += len(contents[-1])
                    except skippable_errors:
                        contents.append(None)
                    if buffered_bytes >= chunk_bytes or num_processed == batch.num_rows:
                        rows = batch.slice(num_processed - len(contents), len(contents))
                        yield rows.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        schema = extend_schema(chunks, chunks.columns, "content binary")
        return chunks.mapInArrow(read_chunks, schema)


class FileListSource(TextFileSource):
    """Reads files from any location by absolute path or URI, without listing directories.

    Paths are never treated as globs. A path with an empty, ``.`` or ``..`` segment matches no file.
    """

    def find(self, requested_files: DataFrame) -> DataFrame:
        prefix = self._prefix
        filesystems = self._filesystems

        def get_file_sizes(batch: pa.RecordBatch) -> list[pa.Array]:
            uris = (prefix + path for path in batch["file_path"].to_pylist())
            return [
                pa.array([_get_file_size(filesystems, uri) for uri in uris], pa.int64())
            ]

        paths = (
            requested_files.select("file_path")
            .dropna()
            .distinct()
            .repartition(get_parallelism(self.spark))
        )
        return derive_columns(paths, get_file_sizes, "file_bytes long").dropna()


class TextFolder(TextFileSource):
    """Reads a directory tree of text files, or a single file, from a local path or a remote URI."""

    def __init__(self, spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES):
        location = Location(spark, path).require("input path")
        self.root, self._only_file = str(location), None
        if location.is_file():
            self.root, file_name = self.root.rsplit("/", 1)
            self._only_file = (file_name, location.total_bytes())
        super().__init__(spark, f"{self.root}/", chunk_bytes)

    def files(self) -> DataFrame:
        """List files as ``(file_path, file_bytes)``, skipping names that start with ``_`` or ``.``.

        The tree is listed breadth-first, with each level's directories distributed across tasks.
        The listing is materialized, so a retried task sees the same files even as new ones arrive.
        """
        if self._only_file:
            return create_local_df(
                self.spark, [self._only_file], "file_path string, file_bytes long"
            )
        seed_df = self.spark.range(1, numPartitions=1)
        return self._files_under(
            seed_df.selectExpr("'' AS file_path", "bigint(NULL) AS file_bytes")
        )

    def find(self, requested_files: DataFrame) -> DataFrame:
        return self.files().join(requested_files, "file_path", "left_semi")

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read the lines of ``files``, defaulting to the whole directory tree."""
        return super().lines(self.files() if files is None else files)

    def _files_under(self, directories: DataFrame) -> DataFrame:
        num_partitions = get_parallelism(self.spark)
        is_dir = isnull("file_bytes")
        pending_dirs = Observation()
        entries = self._open_folders(directories)
        for _ in range(LISTING_DEPTH_PER_JOB - 1):
            entries = self._open_folders(
                entries.repartition(num_partitions, "file_path")
            )
        entries = materialize_to_scratch(
            entries.observe(pending_dirs, count_if(is_dir).alias("n")), "listing"
        )
        if not any(pending_dirs.get.values()):
            return entries
        nested_files = self._files_under(
            entries.filter(is_dir).repartition(num_partitions, "file_path")
        )
        return entries.filter(~is_dir).union(nested_files)

    def _open_folders(self, entries: DataFrame) -> DataFrame:
        """Replace each directory entry (null ``file_bytes``) with its immediate children."""
        root, filesystems = self.root, self._filesystems

        def expand_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = filesystems.open(root)
            for batch in batches:
                yield batch.filter(batch["file_bytes"].is_valid())
                dir_paths = (
                    batch["file_path"].filter(batch["file_bytes"].is_null()).to_pylist()
                )
                selectors = (
                    fs.FileSelector(f"{base_path}/{path}".rstrip("/"))
                    for path in dir_paths
                )
                children = (
                    {
                        "file_path": info.path[len(base_path) + 1 :],
                        "file_bytes": info.size,
                    }
                    for selector in selectors
                    for info in filesystem.get_file_info(selector)
                    if info.is_file or info.type == fs.FileType.Directory
                )
                visible = (
                    entry
                    for entry in children
                    if not HIDDEN_PATH_PATTERN.search(entry["file_path"])
                )
                for rows in batched(visible, LISTING_BATCH_ROWS):
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return entries.mapInArrow(expand_directories, entries.schema)


def restore_files(snapshot: DataFrame, output_path: str) -> TextFolder:
    """Write a ``(file_path, content)`` snapshot as individual files under ``output_path``.

    Rows with null content are skipped. Each file is written atomically and existing files are
    left unchanged, so task retries are idempotent.
    """
    spark = snapshot.sparkSession
    Location(spark, output_path).make_folder()
    source = TextFolder(spark, output_path)
    root = source.root
    filesystems = FileSystems.of(spark)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = filesystems.open(root)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"file path leads out of the folder: {path}")
                _write_file_atomically(
                    filesystem, f"{base_path}/{path}", content.as_buffer()
                )
            yield batch.select(["file_path"])

    files = snapshot.filter(col("content").isNotNull()).select("file_path", "content")
    files.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    return source


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, content: pa.Buffer
) -> None:
    if filesystem.get_file_info(path).is_file:
        return
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def _get_file_size(filesystems: FileSystems, uri: str) -> int | None:
    """Return the file size in bytes, or None if the URI does not refer to an accessible file."""
    leading_segment, *segments = split_uri(uri)[2].split("/")
    if leading_segment or {"", ".", ".."}.intersection(segments) or "\0" in uri:
        return None
    filesystem, path = filesystems.open(uri)
    try:
        return filesystem.get_file_info(path).size
    except OSError as error:
        if error.errno in (errno.EACCES, errno.ENAMETOOLONG):
            return None
        raise


def _read_line_aligned_range(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read the bytes of all lines that start in the byte range ``[start, stop)``."""
    aligned_start = _find_next_line_start(file, start, give_up_at=stop)
    if aligned_start >= min(stop, file.size()):
        return b""
    return file.read_at(
        _find_next_line_start(file, stop, give_up_at=file.size()) - aligned_start,
        aligned_start,
    )


def _find_next_line_start(file: pa.NativeFile, position: int, give_up_at: int) -> int:
    if position == 0:
        return 0
    for offset in range(position - 1, min(give_up_at, file.size()), LOOKAHEAD_BYTES):
        # Read one extra byte to distinguish a lone CR at the end of the block from a split CRLF.
        line_ending = LINE_ENDING_PATTERN.search(
            file.read_at(LOOKAHEAD_BYTES + 1, offset)
        )
        if line_ending and line_ending.start() < LOOKAHEAD_BYTES:
            return offset + line_ending.end()
    return give_up_at
