"""Exact and fuzzy line deduplication with a partition-based edit-distance join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, any line within that edit distance contains one
of them unchanged, at nearly the same offset. Each distinct line is therefore indexed by its
segments and probes the indexes for its own and slightly shorter lengths. The join uses hashes only;
a line's text is fetched only if it has a candidate match, to verify the edit distance.

This holds for any segment boundaries. Templated lines, which share their fixed segments, are
therefore re-segmented where they differ instead of being compared pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wordahead.functions.batches import to_list_array, derive_columns, to_matrix
from wordahead.llm.buckets import Pairs, join_on_buckets
from wordahead.llm.edit_distance import MAX_EDITS, CodePointLines
from wordahead.llm.frames import (
    digest,
    document_key,
    let,
    pack_columns,
    staged,
    unpack_columns,
)
from wordahead.llm.ragged import SubstringHashes, slice_by_weight, mix64
from wordahead.operators.skew import prepare_for_skew_join

TILE_SIDE_LINES = 1024
MAX_TILE_SIDE_BYTES = 1 << 20
SEGMENTATION_SAMPLE_SIZE = 64
_BYTES_PER_BATCH = 1 << 18
_VERIFY_BATCH_SIZE = 1 << 11
_PROBES_SCHEMA = "probes array<long>"


@dataclass(frozen=True)
class LineDedup:
    """Drops every line that is an exact or near duplicate of an earlier line in the corpus.

    Lines are split on LF and ordered by document id, then line number. Two lines are near
    duplicates if both have at least ``min_fuzzy_length`` code points and differ by at most
    ``max_edits`` insertions, deletions or substitutions; shorter lines must match exactly. Matching
    runs against the input, so the earlier line may itself be dropped. Blank lines are always kept.
    """

    max_edits: int = 2
    min_fuzzy_length: int = 24

    def __post_init__(self):
        if not 0 <= self.max_edits < min(self.min_fuzzy_length, MAX_EDITS + 1):
            raise ValueError(
                f"max_edits must be below min_fuzzy_length, and from 0 to {MAX_EDITS}"
            )

    def apply(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return every row with its deduplicated text, ``n_lines`` and ``removed_lines`` (0-based).

        A null text stays null and has no lines; an empty text has one blank line. Null ids sort
        first. Rows with the same id and text are treated as one document and get the same result.
        """
        text = col(text_column)
        rows = pack_columns(documents, key=document_key(col(id_column), text))
        lines = coalesce(split(col("row")[text_column], "\n"), array())
        distinct_lines = staged(self._first_occurrences(rows, lines), "distinct-lines")
        candidates = self._uncrowded(
            staged(self._candidates(distinct_lines, rows, lines), "similar-lines")
        )
        weight = greatest(
            lit(1 / TILE_SIDE_LINES), octet_length("line") / MAX_TILE_SIDE_BYTES
        )
        duplicates = join_on_buckets(
            candidates, col("line_id"), weight, self._verify, "line_id long"
        )
        retained = distinct_lines.join(duplicates.distinct(), "line_id", "anti").select(
            "place.*"
        )
        retained_by_doc = retained.groupBy("key").agg(
            collect_list("line_no").alias("kept")
        )
        deduped = rows.join(
            prepare_for_skew_join(retained_by_doc), "key", "left"
        ).withColumn("cut", let(lines, _cut))
        fields = {text_column: "text", "n_lines": "n_lines", "removed_lines": "removed"}
        return unpack_columns(
            deduped, {name: col("cut")[field] for name, field in fields.items()}
        )

    def probes(self, lines: pa.Array, cuts: np.ndarray | None = None) -> pa.ListArray:
        """Return each line's join keys: its own segment keys first, then its other probe keys.

        A key hashes a line length, a segment index and the segment's text. Segments are evenly
        sized unless ``cuts`` gives each line the boundaries, from 0 to the end, for the single
        length it probes.
        """
        text = CodePointLines(lines)
        num_segments = self.max_edits + 1
        length_diff, segment_idx, shift = np.array(
            sorted(self._selections(), key=_probe_own_line_first)
        ).T
        length = text.lengths[:, None] - length_diff
        if cuts is None:
            start, end = (
                length * n // num_segments + shift
                for n in (segment_idx, segment_idx + 1)
            )
            is_valid = length >= self.min_fuzzy_length
        else:
            start, end = (cuts[:, n] + shift for n in (segment_idx, segment_idx + 1))
            is_valid = length == cuts[:, -1:]
        is_valid &= (start >= 0) & (end <= text.lengths[:, None])
        start, end = (
            (text.starts[:, None] + offset)[is_valid] for offset in (start, end)
        )
        index_hash = mix64(
            (length * num_segments + segment_idx)[is_valid].view(np.uint64)
        )
        keys = SubstringHashes(text.codes).between(start, end) ^ index_hash
        return to_list_array(keys.view(np.int64), is_valid.sum(axis=1))

    def _probes_of_batch(self, batch: pa.RecordBatch) -> list[pa.Array]:
        probe_arrays = []
        for chunk in slice_by_weight(
            pc.binary_length(batch["line"]).to_numpy(), _BYTES_PER_BATCH
        ):
            cuts = (
                to_matrix(batch["cuts"][chunk])
                if "cuts" in batch.schema.names
                else None
            )
            probe_arrays.append(self.probes(batch["line"][chunk], cuts))
        return [pa.concat_arrays(probe_arrays)]

    def _selections(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(length_diff, segment_idx, shift)`` for each substring to probe.

        At least one unchanged segment has, on each side, no more edits than there are segments on
        that side, which bounds the shift.
        """
        for length_diff in range(self.max_edits + 1):
            for segment_idx in range(self.max_edits + 1):
                for shift in range(-segment_idx, segment_idx + 1):
                    if abs(length_diff - shift) <= self.max_edits - segment_idx:
                        yield length_diff, segment_idx, shift

    def _first_occurrences(self, rows: DataFrame, lines: Column) -> DataFrame:
        """Return ``(line_id, place, probes)`` for the first occurrence of each distinct line."""
        exploded = rows.select("key", posexplode(lines).alias("line_no", "line"))
        hashed = exploded.filter(~is_blank(col("line"))).select(
            struct("key", "line_no").alias("place"),
            digest(col("line")).alias("digest"),
            make_valid_utf8("line").alias("line"),
        )
        with_probes = derive_columns(
            hashed, self._probes_of_batch, _PROBES_SCHEMA, dropped=["line"]
        )
        distinct_lines = with_probes.groupBy("digest").agg(
            F.min(struct("place", "probes")).alias("first")
        )
        return distinct_lines.select(
            monotonically_increasing_id().alias("line_id"), "first.*"
        )

    def _candidates(
        self, distinct_lines: DataFrame, rows: DataFrame, lines: Column
    ) -> DataFrame:
        """Return ``(bucket, line_id, place, line)`` for each key on which a line matches another."""
        segments = explode(F.slice("probes", 1, self.max_edits + 1)).alias("bucket")
        entries = distinct_lines.select("line_id", segments)
        index = entries.groupBy("bucket").agg(F.min("line_id").alias("lowest"))
        probe_keys = distinct_lines.select("line_id", explode("probes").alias("bucket"))
        hits = probe_keys.join(prepare_for_skew_join(index), "bucket").filter(
            "line_id != lowest"
        )
        # Lines also probe their own segments, so the index needs only one line id per bucket.
        matched = hits.select(
            "bucket", explode(array("line_id", "lowest")).alias("line_id")
        )
        buckets = matched.groupBy("line_id").agg(collect_set("bucket").alias("buckets"))
        requested_lines = (
            distinct_lines.join(buckets, "line_id")
            .groupBy("place.key")
            .agg(collect_list(struct("line_id", "place", "buckets")).alias("wanted"))
        )
        # Staging frees the shuffled keys before the texts are shuffled. The table grows with the
        # corpus and is far larger than its compressed files, so it must not be broadcast.
        joined = rows.join(staged(requested_lines, "wanted-lines").hint("merge"), "key")
        with_text = joined.select(inline(let(lines, _attach_requested_text)))
        return with_text.select(
            explode("buckets").alias("bucket"), "line_id", "place", "line"
        )

    def _uncrowded(self, candidates: DataFrame) -> DataFrame:
        """Split buckets larger than one tile by re-segmenting their lines into equal-entropy parts.

        Segment boundaries are estimated from a sample and do not affect which pairs are found.
        """

        def choose_boundaries(sample: pa.Table) -> pa.Table:
            lines = CodePointLines(sample["line"].combine_chunks())
            length = sample["length"][0].as_py()
            codes = lines.codes[lines.starts[:, None] + np.arange(length)]
            match_counts = (codes == np.roll(codes, 1, axis=0)).sum(axis=0)
            cum_entropy = np.cumsum(np.log((len(codes) + 1) / (match_counts + 1)))
            inner_cuts = np.searchsorted(
                cum_entropy, np.linspace(0, cum_entropy[-1], self.max_edits + 2)[1:-1]
            )
            return pa.table(
                {"bucket": sample["bucket"][:1], "cuts": [[0, *inner_cuts, length]]}
            )

        sizes = candidates.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min(F.length("line")).alias("length")
        )
        sizes = sizes.filter(col("size") > TILE_SIDE_LINES)
        skewed = candidates.join(prepare_for_skew_join(sizes), "bucket")
        sample = skewed.filter(
            pmod(xxhash64("line_id"), "size") < SEGMENTATION_SAMPLE_SIZE
        )
        cuts = sample.groupBy("bucket").applyInArrow(
            choose_boundaries, "bucket long, cuts array<long>"
        )
        cuts = staged(cuts, "line-cuts")
        if cuts.isEmpty():
            return candidates
        with_probes = derive_columns(
            candidates.join(cuts, "bucket"), self._probes_of_batch, _PROBES_SCHEMA
        )
        rebucketed = with_probes.withColumn("probe", explode(array_distinct("probes")))
        rebucketed = rebucketed.withColumn("bucket", xxhash64("bucket", "probe"))
        unchanged = candidates.join(cuts, "bucket", "anti")
        return staged(
            unchanged.union(rebucketed.select(unchanged.columns)), "parted-lines"
        )

    def _verify(self, batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        """Return the ids of lines within ``max_edits`` of an earlier line.

        Pairs whose later line is already marked as a duplicate are skipped.
        """
        positions = pa.table(batch.select(["place"])).flatten().flatten()
        sort_keys = [(name, "ascending") for name in positions.column_names]
        ranks = np.argsort(
            pc.sort_indices(positions, sort_keys, null_placement="at_start")
        )
        lines = CodePointLines(batch["line"])
        ids, id_indices = np.unique(batch["line_id"], return_inverse=True)
        is_duplicate = np.zeros(len(ids), bool)
        prefiltered = (
            lines.possibly_within(left, right, self.max_edits) for left, right in pairs
        )
        for left, right in _rebatch_pairs(prefiltered):
            later = id_indices[np.where(ranks[left] > ranks[right], left, right)]
            pending = ~is_duplicate[later]
            is_duplicate[
                later[pending][
                    lines.within(left[pending], right[pending], self.max_edits)
                ]
            ] = True
        return pa.record_batch({"line_id": ids[is_duplicate]})


def is_blank(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n")) == ""


def _rebatch_pairs(pairs: Pairs) -> Pairs:
    """Coalesce small batches, as edit distance takes one step per column at any batch size."""
    buffer, count = [], 0
    for left, right in pairs:
        buffer.append((left, right))
        count += len(left)
        if count >= _VERIFY_BATCH_SIZE:
            yield tuple(np.concatenate(buffer, axis=1))
            buffer, count = [], 0
    if count:
        yield tuple(np.concatenate(buffer, axis=1))


def _cut(lines: Column) -> Column:
    """Return ``(text, n_lines, removed)``, keeping only blank lines and those listed in ``kept``."""
    line_numbers = transform(lines, lambda line, i: i)

    def remove_lines(removed: Column) -> Column:
        remaining = array_join(
            transform(array_except(line_numbers, removed), lambda i: lines[i]), "\n"
        )
        text = when(size(lines) > 0, remaining).alias("text")
        return struct(text, size(lines).alias("n_lines"), removed.alias("removed"))

    removal_candidates = array_except(line_numbers, coalesce("kept", array()))
    return let(
        F.filter(removal_candidates, lambda i: ~is_blank(lines[i])), remove_lines
    )


def _attach_requested_text(lines: Column) -> Column:
    def with_text(request: Column) -> Column:
        return request.withField(
            "line", make_valid_utf8(lines[request["place"]["line_no"]])
        )

    return transform("wanted", with_text)


def _probe_own_line_first(selection: tuple[int, int, int]) -> bool:
    length_diff, _, shift = selection
    return bool(length_diff or shift)
