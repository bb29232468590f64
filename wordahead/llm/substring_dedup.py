"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single corpus-wide index would need a shuffle in every merge pass. Instead, windows (byte strings
of the minimum length) are first partitioned by minimizer, which co-locates identical windows and
filters out those with a unique minimizer. The text covering the remaining windows is split into
chunks (``piece`` in the schemas), and identical chunks are deduplicated and counted. Separate tasks
build a BWT for each shard of chunks, and each partition's shards are then merged to find the
duplicate windows. Hashes only route windows to partitions; the merged index decides what repeats.

An oversized partition, such as one for a passage in a third of all documents, is recursively
repartitioned with longer minimizers. Each level splits a chunk into only a few smaller ones and
passes on the distinct chunks whose partition is still oversized. The final fallback is one
partition per distinct window, which holds a single chunk.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wordahead.functions.batches import extend_schema
from wordahead.llm.bwt import MergedIndex, Transform
from wordahead.llm.frames import (
    digest,
    let,
    pack_columns,
    staged,
    unpack_columns,
    encode_utf8,
)
from wordahead.llm.minimizers import minimizer_runs
from wordahead.llm.ragged import flatten_bytes, slice_by_weight, run_offsets
from wordahead.operators.skew import prepare_for_skew_join
from wordahead.runtime import distribute_package, get_parallelism

SHARDS_PER_INDEX = 4
MAX_SHARD_BYTES = 1 << 18
_SHARD_SCHEMA = (
    "index long, last_column binary, mark_rows array<long>, "
    "pieces array<struct<piece binary, copies long, length int>>"
)


@dataclass(frozen=True)
class _PartitionStrategy:
    """Minimizer length as a fraction of the window, and the partition key expression for its runs.

    By default a chunk holds at most as many windows as can overlap one minimizer occurrence.
    Periodic text, whose minimizer keeps recurring, then splits into identical chunks.
    """

    gram_share: float
    part: str
    windows_per_piece: int | None = None

    def gram(self, window_size: int) -> int:
        return max(int(window_size * self.gram_share), 1)

    def most_windows(self, window_size: int) -> int:
        return self.windows_per_piece or window_size - self.gram(window_size) + 1


# Adjacent runs with the same partition key are merged into one chunk instead of overlapping.
_PARTITION_STRATEGIES = (
    # Key on a block of one text containing the minimizer, so a copied passage mostly shares a key.
    _PartitionStrategy(0.25, "min(xxhash64(key, first div 32768))"),
    # Key on the minimizer alone, so the unchanged regions of near duplicates become identical chunks.
    _PartitionStrategy(0.5, "anchor"),
    # A partition's chunks differ only around the minimizer; each level cuts that margin to a quarter.
    _PartitionStrategy(7 / 8, "anchor"),
    _PartitionStrategy(31 / 32, "anchor"),
    _PartitionStrategy(1, "anchor"),
)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same document.
    Matches never cross documents and are computed on the original input. ``index_bytes`` is the
    target size of a merged index and the maximum size of a partition; it bounds task memory and
    does not affect the result.
    """

    min_length: int = 200
    index_bytes: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.min_length <= MAX_SHARD_BYTES:
            raise ValueError(f"min_length must be from 1 to {MAX_SHARD_BYTES}")

    def apply(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``removed_spans`` (maximal byte ranges, ``end`` exclusive) and the ``kept`` bytes.

        A null text is treated as empty. Identical texts are searched once regardless of id, and
        duplicate rows count as copies. A span may split a multi-byte character, so ``kept`` is binary.
        """
        rows = pack_columns(documents, key=digest(encode_utf8(text_column)))
        data = encode_utf8(col("row")[text_column])
        texts = rows.groupBy("key").agg(
            F.first(data).alias("data"), count("*").alias("copies")
        )
        windows = self._repeated_windows(texts, _PARTITION_STRATEGIES)
        byte_ranges = windows.withColumn("last", col("last") + (self.min_length - 1))
        span = struct(col("first").alias("start"), (col("last") + 1).alias("end"))
        spans = (
            _merge_ranges(byte_ranges)
            .groupBy("key")
            .agg(collect_list(span).alias("spans"))
        )
        # Avoid a broadcast: the spans grow with the corpus and are far larger in memory than on disk.
        with_spans = rows.join(
            staged(spans, "repeated-spans").hint("merge"), "key", "left"
        ).select(
            "row",
            data.alias("data"),
            sort_array(coalesce("spans", array())).alias("spans"),
        )
        remaining_bytes = let(col("data"), _remove_spans)
        return unpack_columns(
            with_spans, {"removed_spans": col("spans"), "kept": remaining_bytes}
        )

    def _repeated_windows(
        self, texts: DataFrame, strategies: Sequence[_PartitionStrategy]
    ) -> DataFrame:
        """Return ``(key, first, last)`` ranges of duplicate windows in ``(key, data, copies)`` rows."""
        strategy, *finer_strategies = strategies
        runs = self._suspect_runs(texts, strategy)
        chunks = staged(
            self._cut(texts, runs, strategy.most_windows(self.min_length)), "cuttings"
        )
        chunk_counts = chunks.groupBy("part", "data").agg(
            F.sum("copies").alias("copies")
        )
        distinct_chunks = staged(
            chunk_counts.withColumn("piece", digest(col("data"))), "pieces"
        )
        sizes = staged(
            distinct_chunks.groupBy("part").agg(F.sum(length("data")).alias("size")),
            "parts",
        )
        fits_index = (col("size") <= self.index_bytes) | lit(not finer_strategies)
        total_bytes, num_oversized = sizes.agg(
            F.sum(when(fits_index, col("size"))), count_if(~fits_index)
        ).first()

        duplicates = self._search(
            distinct_chunks.join(sizes.filter(fits_index), "part", "semi"),
            total_bytes or 0,
        )
        if num_oversized:
            oversized = distinct_chunks.join(sizes.filter(~fits_index), "part", "semi")
            oversized = staged(
                oversized.select(col("piece").alias("key"), "data", "copies"), "crowded"
            )
            oversized_duplicates = self._repeated_windows(oversized, finer_strategies)
            duplicates = duplicates.unionByName(
                oversized_duplicates.withColumnRenamed("key", "piece")
            )
        with_offsets = chunks.join(duplicates, "piece")
        return with_offsets.selectExpr(
            "key", "offset + first AS first", "offset + last AS last"
        )

    def _suspect_runs(
        self, texts: DataFrame, strategy: _PartitionStrategy
    ) -> DataFrame:
        """Return ``(key, part, first, last)`` for runs of windows whose minimizer is not unique."""
        ngram_size = strategy.gram(self.min_length)

        def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for runs in minimizer_runs(
                    *flatten_bytes(batch["data"]), self.min_length, ngram_size
                ):
                    texts = batch.select(["key", "copies"]).take(runs.pop("text"))
                    runs["places"] *= texts["copies"].to_numpy()
                    yield pa.record_batch({"key": texts["key"], **runs})

        distribute_package(texts.sparkSession)
        schema = extend_schema(
            texts, ["key"], "anchor long, first long, last long, places long"
        )
        runs = staged(texts.mapInArrow(find_runs, schema), "minimizers")
        minimizers = runs.groupBy("anchor").agg(
            F.sum("places").alias("occurrences"), expr(strategy.part).alias("part")
        )
        candidates = runs.join(
            prepare_for_skew_join(minimizers.filter("occurrences > 1")), "anchor"
        )
        return candidates.select("key", "part", "first", "last")

    def _cut(self, texts: DataFrame, runs: DataFrame, max_windows: int) -> DataFrame:
        """Split the bytes of each run into bounded-length chunks, with each window in only one."""

        def extract_chunks(data: Column) -> Column:
            def extract_chunk(spec: Column) -> Column:
                return spec.withField(
                    "data", substring(data, spec["offset"] + 1, spec["length"])
                )

            return F.transform("plans", extract_chunk)

        offsets = sequence("first", "last", lit(max_windows))
        extra_windows = least(col("last") - col("offset"), lit(max_windows - 1))
        spec = struct(
            "part", "offset", (extra_windows + self.min_length).alias("length")
        )
        with_offsets = _merge_ranges(runs, "part").withColumn(
            "offset", explode(offsets)
        )
        chunk_specs = with_offsets.groupBy("key").agg(collect_list(spec).alias("plans"))
        joined = texts.join(prepare_for_skew_join(chunk_specs), "key")
        chunks = joined.select(
            "key", "copies", inline(let(col("data"), extract_chunks))
        )
        return chunks.drop("length").withColumn("piece", digest(col("data")))

    def _search(self, chunks: DataFrame, total_bytes: int) -> DataFrame:
        """Return ``(piece, first, last)`` ranges of duplicate windows, given complete partitions."""
        num_tasks = get_parallelism(chunks.sparkSession)
        sharded = chunks.withColumns(
            {
                "index": pmod(
                    xxhash64("part"), max(total_bytes // self.index_bytes, num_tasks)
                ),
                "shard": pmod(xxhash64("piece"), SHARDS_PER_INDEX),
            }
        )
        by_shard = sharded.repartition(num_tasks, "index", "shard").groupBy(
            "index", "shard"
        )
        transforms = by_shard.applyInArrow(_build_shard_bwt, _SHARD_SCHEMA)
        by_index = transforms.repartition(num_tasks, "index").groupBy("index")
        return by_index.applyInArrow(
            lambda shards: _find_duplicate_ranges(shards, self.min_length),
            "piece binary, first long, last long",
        )


def _build_shard_bwt(shard: pa.Table) -> pa.Table:
    data = shard["data"].combine_chunks()
    lengths = pc.binary_length(data).cast(pa.int32())
    metadata = shard.select(["piece", "copies"]).append_column("length", lengths)
    metadata = metadata.to_struct_array().combine_chunks()
    slices = slice_by_weight(lengths.to_numpy(), MAX_SHARD_BYTES)
    transforms = [Transform.of(*flatten_bytes(data[row_slice])) for row_slice in slices]
    return pa.table(
        {
            "index": shard["index"][: len(slices)],
            "last_column": [
                transform.last_column.tobytes() for transform in transforms
            ],
            "mark_rows": [transform.mark_rows for transform in transforms],
            "pieces": pa.ListArray.from_arrays(
                [0, *(row_slice.stop for row_slice in slices)], metadata
            ),
        }
    )


def _find_duplicate_ranges(shards: pa.Table, window_size: int) -> pa.Table:
    transforms = [
        Transform(
            np.frombuffer(last_column.as_buffer(), np.uint8),
            mark_rows.values.to_numpy(),
        )
        for last_column, mark_rows in zip(shards["last_column"], shards["mark_rows"])
    ]
    digests, copies, lengths = shards["pieces"].combine_chunks().flatten().flatten()
    chunk_idx, suffix_lengths = MergedIndex(transforms, window_size).repeated_rows(
        copies.to_numpy()
    )
    windows = np.sort(
        chunk_idx << 32 | (lengths.to_numpy()[chunk_idx] - suffix_lengths)
    )
    offsets = run_offsets(windows - np.arange(len(windows)))
    chunk_idx, first = np.divmod(windows[offsets[:-1]], 1 << 32)
    last = first + np.diff(offsets) - 1
    return pa.table({"piece": digests.take(chunk_idx), "first": first, "last": last})


def _merge_ranges(ranges: DataFrame, *group_columns: str) -> DataFrame:
    """Merge overlapping or adjacent ``(first, last)`` ranges per ``key`` and ``group_columns``."""
    window_spec = Window.partitionBy("key", *group_columns).orderBy("first")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = ranges.repartition("key").withColumn(
        "after_gap", col("first") > prev_max_last + 1
    )
    with_group_ids = with_gap_flags.withColumn(
        "gaps", count_if("after_gap").over(window_spec)
    )
    return with_group_ids.groupBy("key", *group_columns, "gaps").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _remove_spans(data: Column) -> Column:
    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(data, start + 1, end - start).cast("string")

    starts = array_prepend("spans.end", lit(0))
    ends = array_append("spans.start", length("data"))
    return array_join(zip_with(starts, ends, slice_bytes), "").cast("binary")
