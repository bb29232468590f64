"""Document fingerprints made of closed syncmers, in built-in functions only.

A k-mer (k consecutive UTF-8 bytes) is a closed syncmer if the smallest of its s-mers, in the order
of a hash, stands at its start or at its end (Edgar, 2021). The choice looks at nothing outside the
k-mer, so a passage has the same anchors wherever it is copied to. About ``2 / (k - s + 1)`` of all
k-mers are chosen, and at least one in any ``2k - s`` bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    col,
    collect_set,
    contains,
    count_distinct,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wordahead.llm.frames import let, unpack_columns, encode_utf8
from wordahead.operators.skew import prepare_for_skew_join

KMERS_PER_CHUNK = 1024


@dataclass(frozen=True)
class Syncmers:
    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("syncmers need 0 < s < k")

    def anchors(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """``(doc_id, offset, hash)``: the byte offset and the XXH64 of every syncmer of every row.

        Null texts and texts of fewer than k bytes have none.
        """
        texts = documents.select(
            col(id_column).alias("doc_id"), encode_utf8(text_column).alias("data")
        )
        return (
            self._k_mers(texts).filter("is_closed").select("doc_id", "offset", "hash")
        )

    def fingerprints(
        self,
        documents: DataFrame,
        key: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """One row for each key, with a ``fingerprint`` in place of its text.

        A fingerprint is the sorted set of the upper 32 bits of the anchors' hashes. A text too
        short to hold a syncmer is its own only anchor; a null text is an empty one. Rows with the
        same key, null included, pool their anchors. Texts are never shuffled, and fingerprints are
        not either if the rows are already partitioned by a part of the key.
        """
        keys = {f"key_{number}": name for number, name in enumerate(key)}
        others = (col(f"`{name}`") for name in documents.drop(text_column).columns)
        whole = _high_32_bits(xxhash64(encode_utf8(text_column)))
        texts = documents.select(
            *(col(name).alias(alias) for alias, name in keys.items()),
            struct(struct(*others).alias("row"), whole.alias("whole")).alias("about"),
            encode_utf8(text_column).alias("data"),
        )
        # The first k-mer of each text carries its other columns, so that the rest stay narrow.
        is_first = col("offset") == 0
        is_closed = col("is_closed")
        # The grouping sorts all rows of its task, and in a run like "-----" each k-mer is closed.
        is_new = is_closed & ~col("is_repeat")
        chosen = (
            self._k_mers(texts)
            .filter(is_first | is_new)
            .select(
                *keys,
                when(is_first, col("about")).alias("about"),
                when(is_closed, _high_32_bits(col("hash"))).alias("anchor"),
            )
        )
        pooled = chosen.groupBy(*keys).agg(
            first("about", ignorenulls=True).alias("about"),
            sort_array(collect_set("anchor")).alias("anchors"),
        )
        fingerprint = when(size("anchors") > 0, col("anchors")).otherwise(
            array("whole")
        )
        # Taking the key from the grouping lets later steps keep its partitioning.
        added = {name: col(alias) for alias, name in keys.items()} | {
            "fingerprint": fingerprint
        }
        return unpack_columns(pooled.select(*keys, "about.*", "anchors"), added)

    def _k_mers(self, texts: DataFrame) -> DataFrame:
        """Replace ``data`` by ``(offset, hash, is_closed, is_repeat)`` per k-mer, one at least.

        A repeat equals a k-mer of its chunk that starts at most k bytes earlier.

        K-mers are rows rather than array elements because rows go through generated code, which is
        several times faster here than array lambdas. Chunks keep the arrays of long texts small.
        """
        reach, place = self.k - self.s, col("place")

        def starts(data: Column, length: int, step: int = 1) -> Column:
            last = greatest(F.length(data) - (length - 1), lit(1))
            return sequence(lit(1), last, lit(step))

        def chunks(data: Column) -> Column:
            length = KMERS_PER_CHUNK + self.k - 1
            places = starts(data, self.k, KMERS_PER_CHUNK)
            return transform(places, lambda i: substring(data, i, length))

        def ranks(data: Column) -> Column:
            return transform(
                starts(data, self.s), lambda i: F.hash(substring(data, i, self.s))
            )

        k_mers = (
            texts.select(
                "*", posexplode(let(col("data"), chunks)).alias("chunk_no", "chunk")
            )
            .withColumn("ranks", let(col("chunk"), ranks))
            .withColumn("place", explode(starts(col("chunk"), self.k)))
        )
        smallest = array_min(F.slice("ranks", place, reach + 1))
        at_edges = least(get("ranks", place - 1), get("ranks", place + (reach - 1)))
        k_mer = substring("chunk", place, self.k)
        back = least(place - 1, lit(self.k))
        just_before = substring("chunk", place - back, back + (self.k - 1))
        return k_mers.select(
            *texts.drop("data").columns,
            (col("chunk_no") * KMERS_PER_CHUNK + place - 1).alias("offset"),
            xxhash64(k_mer).alias("hash"),
            ((size("ranks") > reach) & (smallest == at_edges)).alias("is_closed"),
            contains(just_before, k_mer).alias("is_repeat"),
        )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """The Jaccard similarity of two fingerprints."""
    shared = size(array_intersect(left, right))
    return let(shared, lambda count: count / (size(left) + size(right) - count))


def to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as text, with eight hexadecimal digits for each anchor."""

    def digits(anchor: Column) -> Column:
        return lpad(F.hex(anchor.bitwiseAND(0xFFFFFFFF)), 8, "0")

    return lower(array_join(transform(fingerprint, digits), ""))


def find_passage_origins(anchors: DataFrame) -> DataFrame:
    """Match passages by position to the place where the corpus first has them.

    Each anchor is paired with its first occurrence only, so a passage in many documents gives one
    match for each. Anchors that moved by the same distance make one row: ``doc_id``, ``origin_id``,
    the byte offsets ``first_anchor``, ``last_anchor`` and ``origin_offset``, and ``n_anchors``.
    Rows without an id are left out, and repeated rows count once.
    """
    anchors = anchors.dropna()
    place = struct("doc_id", "offset")
    origins = anchors.groupBy("hash").agg(F.min(place).alias("origin"))
    matches = anchors.join(prepare_for_skew_join(origins), "hash").filter(
        place != col("origin")
    )
    shift = (col("offset") - col("origin.offset")).alias("shift")
    passages = matches.groupBy(
        "doc_id", col("origin.doc_id").alias("origin_id"), shift
    ).agg(
        F.min("offset").alias("first_anchor"),
        F.max("offset").alias("last_anchor"),
        F.min("origin.offset").alias("origin_offset"),
        count_distinct("offset").alias("n_anchors"),
    )
    return passages.drop("shift")


def _high_32_bits(value: Column) -> Column:
    return shiftright(value, 32).cast("int")
