"""Tests for SimHash grouping (against an all-pairs reference), bucket joins and connected components."""

import random
import re
import string
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    label_connected_components,
)
from tests.support import assert_same_rows, read_table_rows
from wordahead.llm import jobs, simhash
from wordahead.llm.buckets import join_on_buckets
from wordahead.llm.components import find_component_roots
from wordahead.runtime import create_local_df


def plain_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(fingerprints: list[int]) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return label_connected_components(len(fingerprints), edges)


def test_sample_groups_match_all_pairs_reference(spark, sample_tables):
    rows = sorted(
        read_table_rows(sample_tables, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [plain_simhash(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root]["doc_id"])
        for row, fingerprint, root in zip(
            rows, fingerprints, reference_component_ids(fingerprints)
        )
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_tables), expected)


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(1)
    near_duplicates = (
        apply_random_edits(generate_text(2, 400), 3, rng) for _ in range(40)
    )
    texts = [*EDGE_CASE_TEXTS, "ONE", generate_text(1, 30_000), *near_duplicates]
    fingerprints = list(map(plain_simhash, texts))
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    assert [
        int(simhash.simhash((t or "").encode())) % 2**64 for t in texts
    ] == fingerprints
    corpus = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(corpus)
    roots = set(reference_component_ids(fingerprints))
    assert deduped_df.columns == corpus.columns and len(roots) < len(texts) - 10
    assert_same_rows(
        deduped_df.select("doc_id", "text", "key"),
        [(i, texts[i], "mine") for i in roots],
    )


@pytest.mark.parametrize("planned_for", [100, 10**7, 10**10])
def test_components_are_independent_of_block_and_tile_counts(
    spark, monkeypatch, planned_for
):
    monkeypatch.setattr(simhash, "TILE_SIDE", 16)
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(63) for _ in range(5)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    nodes_df = create_local_df(spark, zip(fingerprints), "node long")
    edges_df = simhash.link_similar_fingerprints(
        nodes_df, simhash.choose_block_masks(planned_for, 4), 4
    )
    roots = enumerate(reference_component_ids(fingerprints))
    expected = [(fingerprints[i], fingerprints[root]) for i, root in roots if i != root]
    assert_same_rows(find_component_roots(edges_df), expected)


def test_split_bucket_emits_each_pair_once(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def list_pairs(batch, index_pairs):
        ids = batch["id"].to_numpy()
        id_pairs = [
            sorted(pair)
            for left, right in index_pairs
            for pair in zip(ids[left], ids[right])
        ]
        return pa.record_batch({"pair": pa.array(id_pairs, pa.list_(pa.int64()))})

    members_df = spark.range(90).withColumn("bucket", expr("greatest(id div 3, 20)"))
    pairs_df = join_on_buckets(
        members_df, col("id"), lit(0.1), list_pairs, "pair array<long>"
    )
    expected = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if max(a // 3, 20) == max(b // 3, 20)
    ]
    assert_same_rows(pairs_df.selectExpr("pair[0]", "pair[1]"), expected)


def test_long_chain_forms_single_component(spark):
    edges_df = create_local_df(
        spark, [*pairwise(range(200)), (5, 5), (7, 8)], "node long, root long"
    )
    assert_same_rows(
        find_component_roots(edges_df), [(node, 0) for node in range(1, 200)]
    )
