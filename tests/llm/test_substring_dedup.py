"""Tests for BWT merging and substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from wordahead.llm.bwt import MergedIndex, Transform
from wordahead.llm.ragged import flatten_bytes
from wordahead.llm.substring_dedup import SubstringDedup

byte_strings = st.lists(st.sampled_from([0, 97, 255]), max_size=20).map(bytes)
sharded_strings = st.lists(
    st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4
)


def reference_substring_dedup(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_length] for data in encoded for i in range(len(data))
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


def assert_dedup_matches_reference(
    spark, rows: list[tuple], dedup: SubstringDedup
) -> None:
    expected = dict(
        zip(
            rows,
            reference_substring_dedup([text for _, text in rows], dedup.min_length),
        )
    )
    actual = dedup.apply(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (row.removed_spans, row.kept) == expected[row.doc_id, row.text]
        assert row.spans == row["a.b"] == "mine"


@settings(deadline=None)
@given(sharded_strings, st.integers(1, 24))
def test_merged_index_lcp_array_matches_sorted_suffixes(shards, depth):
    transforms = [Transform.of(*flatten_bytes(pa.array(shard))) for shard in shards]
    suffixes = sorted(
        text[i:] for shard in shards for text in shard for i in range(len(text) + 1)
    )
    expected = [0] + [
        min(len(commonprefix(pair)), depth) for pair in pairwise(suffixes)
    ]
    assert MergedIndex(transforms, depth).common_prefixes().tolist() == expected


def test_removes_injected_duplicates_at_default_min_length(spark):
    rng = random.Random(1)
    passage = generate_text(1, 90)
    long_text = generate_text(2, 25_000)
    unique_text = "".join(rng.choices("bcdfgh", k=1000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 30, rng),
        *(
            generate_text(10 + i, i * 9) + passage + generate_text(30 + i, 40)
            for i in range(8)
        ),
        f"{unique_text[:200]}1{unique_text[:200]}",
        f"{unique_text[200:399]}2{unique_text[200:399]}",
        unique_text[400:700],
        unique_text[400:550],
        unique_text[550:700],
        "z" * 200,
        "y" * 201,
        "é" + unique_text[700:],
        "©" + unique_text[700:],
    ]
    null_or_duplicate_id_rows = [
        (None, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (3, passage),
        *[(77, generate_text(5, 60))] * 2,
    ]
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), *null_or_duplicate_id_rows], SubstringDedup()
    )


@pytest.mark.parametrize("index_bytes", [150, 1 << 19])
def test_splitting_oversized_partitions_preserves_result(spark, index_bytes):
    rng = random.Random(2)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    texts = [
        generate_noise() + "a passage that many share" * (i % 2) + generate_noise()
        for i in range(150)
    ]
    texts += [generate_noise() + "=" * length for length in range(12, 40)]
    assert_dedup_matches_reference(
        spark, list(enumerate(texts)), SubstringDedup(16, index_bytes)
    )


def test_identical_texts_are_searched_once(spark, monkeypatch):
    original_suspect_runs = SubstringDedup._suspect_runs
    input_counts = []

    def spy_suspect_runs(dedup, texts_df, partitioning):
        input_counts.append(texts_df.count())
        return original_suspect_runs(dedup, texts_df, partitioning)

    monkeypatch.setattr(SubstringDedup, "_suspect_runs", spy_suspect_runs)
    texts = [generate_text(1, 80)] * 40 + ["short"] * 2 + [generate_text(2, 80)]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), SubstringDedup())
    assert input_counts == [3]


def test_oversized_partitions_do_not_explode_to_one_row_per_window(spark, monkeypatch):
    original_suspect_runs = SubstringDedup._suspect_runs
    output_counts = []

    def spy_suspect_runs(dedup, texts_df, partitioning):
        runs_df = original_suspect_runs(dedup, texts_df, partitioning)
        output_counts.append(runs_df.count())
        return runs_df

    monkeypatch.setattr(SubstringDedup, "_suspect_runs", spy_suspect_runs)
    # Synthetic data: one phrase repeated many times between a distinct prefix and suffix.
    texts = [
        generate_text(i, 10) + " and so on" * (100 + i) + generate_text(100 + i, 10)
        for i in range(60)
    ]
    assert_dedup_matches_reference(
        spark, list(enumerate(texts)), SubstringDedup(index_bytes=30_000)
    )
    assert len(output_counts) > 1
    assert sum(output_counts) < sum(map(len, texts)) / 20
