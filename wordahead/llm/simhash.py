"""Near-duplicate document detection with SimHash and pigeonhole blocking (Manku et al., 2007).

When split into b blocks, two fingerprints that differ in at most d bits match on at least b - d
blocks. Each combination of b - d blocks is therefore a join key, and only pairs that share a key
need their Hamming distance verified. Identical fingerprints are deduplicated before the join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, transform, xxhash64
from xxhash import xxh64_intdigest

from wordahead.functions.batches import derive_columns
from wordahead.llm.buckets import Pairs, join_on_buckets
from wordahead.llm.components import UnionFind, with_component_ids
from wordahead.llm.frames import pack_columns, staged, unpack_columns, encode_utf8

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_SIDE = 1024
# Shuffling one extra key costs about as much as verifying this many pairs.
PAIRS_PER_KEY = 100


def simhash(text: bytes, shingle_words: int = 4) -> np.int64:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def choose_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the bit mask of each join key as a signed long.

    More blocks mean more keys but smaller buckets. Every block count finds the same pairs, so this
    picks the one with the lowest expected cost for ``num_fingerprints``.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (PAIRS_PER_KEY + bucket_size / 2)

    block_count = min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    bits = np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64)
    blocks = [block.sum() for block in np.array_split(bits, block_count)]
    return (
        np.sum(list(combinations(blocks, block_count - max_distance)), axis=1)
        .view(np.int64)
        .tolist()
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is labelled with its smallest id. Null texts and texts with no words have fingerprint 0
    and are linked as usual. Duplicate rows are all returned; a row with a null id is linked but
    cannot label a component.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be below {FINGERPRINT_BITS}"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.array([simhash(text.as_py(), shingle_words) for text in batch["data"]])

    texts = documents.select(
        col(id_column).alias("doc_id"), encode_utf8(text_column).alias("data")
    )
    fingerprints = staged(
        derive_columns(texts, compute_fingerprints, "node long", ["data"]), "simhashes"
    )
    masks = choose_block_masks(fingerprints.count(), max_distance)
    edges = link_similar_fingerprints(fingerprints.select("node"), masks, max_distance)
    grouped = with_component_ids(fingerprints, edges, "doc_id")
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def link_similar_fingerprints(
    fingerprints: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within ``max_distance``."""
    node = col("node")
    join_keys = transform(
        lit(np.array(masks)), lambda mask: xxhash64(mask, node.bitwiseAND(mask))
    )
    bucketed = fingerprints.distinct().withColumn("bucket", explode(join_keys))
    verify = partial(_link_similar_pairs, max_distance)
    edges = join_on_buckets(
        bucketed, node, lit(1 / TILE_SIDE), verify, "node long, root long"
    )
    return staged(edges, "simhash-links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Rows with the same id, including null, count as one document and are deduplicated to one row.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    # Wrap the id in a struct to make the join null-safe.
    canonical_keys = groups.filter("doc_id <=> component_id").select(
        struct("doc_id").alias("key")
    )
    rows = pack_columns(documents, key=struct(col(id_column).alias("doc_id")))
    return unpack_columns(
        rows.dropDuplicates(["key"]).join(canonical_keys, "key", "semi")
    )


def _link_similar_pairs(
    max_distance: int, batch: pa.RecordBatch, pairs: Pairs
) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    union_find = UnionFind(nodes)
    bits = nodes.view(np.uint64)
    for left, right in pairs:
        is_similar = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_find.unite(left[is_similar], right[is_similar])
    roots = union_find.roots()
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
