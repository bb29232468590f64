"""Tests for the segment join and banded edit distance against brute-force Levenshtein distance."""

import random
from collections import Counter
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from wordahead.llm import line_dedup
from wordahead.llm.edit_distance import CodePointLines
from wordahead.llm.line_dedup import LineDedup


@cache
def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def make_similar_line_pairs(n_pairs: int, max_edits: int) -> list[tuple[str, str]]:
    rng = random.Random(max_edits)
    lines = ("".join(rng.choices("aé", k=rng.randrange(80))) for _ in range(n_pairs))
    return [
        (line, apply_random_edits(line, rng.randint(0, max_edits), rng, "aé😀"))
        for line in lines
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 31])
def test_banded_distance_matches_full_levenshtein(max_edits):
    pairs = make_similar_line_pairs(400, 2 * max_edits + 2)
    lines = CodePointLines(pa.array([line for pair in pairs for line in pair]))
    left, right = np.arange(2 * len(pairs)).reshape(-1, 2).T
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert np.array_equal(lines.within(left, right, max_edits), distances <= max_edits)
    parities = lines.bigram_parities()
    assert (np.bitwise_count(parities[left] ^ parities[right]) <= 4 * distances).all()


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_longer_near_duplicate_probes_segment_of_shorter_line(max_edits):
    dedup = LineDedup(max_edits, min_fuzzy_length=max_edits + 1)
    for pair in make_similar_line_pairs(1000, max_edits):
        shorter_keys, longer_keys = dedup.probes(
            pa.array(sorted(pair, key=len))
        ).to_pylist()
        assert (
            set(shorter_keys[: max_edits + 1]) & set(longer_keys)
            or min(map(len, pair)) <= max_edits
        )


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_near_duplicates_share_join_key_for_any_segment_boundaries(max_edits):
    rng = random.Random(1)
    for pair in make_similar_line_pairs(1000, max_edits):
        min_length = min(map(len, pair))
        boundaries = [
            0,
            *sorted(rng.choices(range(min_length + 1), k=max_edits)),
            min_length,
        ]
        left_keys, right_keys = (
            LineDedup(max_edits)
            .probes(pa.array(pair), np.array([boundaries] * 2))
            .to_pylist()
        )
        assert set(left_keys) & set(right_keys)


def test_templated_lines_are_split_into_small_buckets(spark):
    line_expr = "concat('This page was made by the same template, no. ', left(md5(string(id)), 9))"
    candidates_df = spark.range(5000).selectExpr(
        "0L AS bucket", "id AS line_id", f"{line_expr} AS line"
    )
    bucket_sizes_df = LineDedup()._uncrowded(candidates_df).groupBy("bucket").count()
    assert bucket_sizes_df.groupBy().max("count").first()[0] < 50


@pytest.mark.parametrize("max_edits, tile_side", [(2, 1024), (3, 8)])
def test_removes_near_duplicates_of_any_earlier_line(
    spark, monkeypatch, max_edits, tile_side
):
    monkeypatch.setattr(line_dedup, "TILE_SIDE_LINES", tile_side)
    rng = random.Random(1)
    base_lines = [
        generate_text(seed, 20)[:length]
        for seed, length in enumerate([3, 23, 24, 26, 40, 40, 50])
    ]
    all_lines = [
        apply_random_edits(rng.choice(base_lines), rng.randrange(5), rng)
        for _ in range(280)
    ]
    doc_lines = list(batched(all_lines, 4))

    def is_near_duplicate(a, b):
        is_candidate = (
            min(len(a), len(b)) >= 24 and (Counter(a) - Counter(b)).total() <= max_edits
        )
        return a == b or is_candidate and levenshtein(a, b) <= max_edits

    is_removed = [
        bool(line)
        and any(is_near_duplicate(line, earlier) for earlier in all_lines[:i])
        for i, line in enumerate(all_lines)
    ]
    df = documents(spark, enumerate(map("\n".join, doc_lines)))
    actual = LineDedup(max_edits).apply(df).collect()
    assert len(actual) == len(doc_lines)
    for row in actual:
        removed = [
            line_no for line_no in range(4) if is_removed[4 * row.doc_id + line_no]
        ]
        remaining = [
            line
            for line_no, line in enumerate(doc_lines[row.doc_id])
            if line_no not in removed
        ]
        assert (row.removed_lines, row.text, row.n_lines) == (
            removed,
            "\n".join(remaining),
            4,
        )


def test_verify_batches_candidate_pairs_into_few_distance_calls(monkeypatch):
    rng = random.Random(1)
    base_line = generate_text(1, 80)
    texts = [apply_random_edits(base_line, rng.randint(1, 4), rng) for _ in range(400)]
    positions = [{"line_no": line_no} for line_no in range(400)]
    batch = pa.record_batch({"line_id": range(400), "place": positions, "line": texts})
    left, right = np.triu_indices(400, 1)
    expected = set(right[CodePointLines(batch["line"]).within(left, right, 2)].tolist())
    original_within, calls = CodePointLines.within, []
    monkeypatch.setattr(
        CodePointLines,
        "within",
        lambda *args: calls.append(1) or original_within(*args),
    )
    blocks = zip(np.array_split(left, 50), np.array_split(right, 50))
    assert set(LineDedup()._verify(batch, blocks)["line_id"].to_pylist()) == expected
    assert expected and len(calls) < 10


def test_edge_case_rows(spark):
    long_line = generate_text(1, 20_000)
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 100)),
        (None, "first", "first"),
        (1, f"{long_line}\n\nsame\n \nsame\nfirst\n", f"{long_line}\n\nsame\n \n"),
        (2, f"x{long_line[1:2000]}{long_line[2001:]}", ""),
        (3, f"xyz{long_line}", f"xyz{long_line}"),
        *[(4, "twice\nsame", "twice")] * 2,
        (4, "same\nother text", "other text"),
    ]
    df = documents(spark, [case[:2] for case in cases])
    actual = LineDedup().apply(df).select("doc_id", "text", "lines", "`a.b`").collect()
    assert Counter(actual) == Counter(
        (doc_id, text, "mine", "mine") for doc_id, _, text in cases
    )
