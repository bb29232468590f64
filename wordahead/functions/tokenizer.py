"""Column expressions that map each word to a single BPE token."""

import pickle
from collections.abc import Callable
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, get, octet_length, rtrim, when
from pyspark.sql.types import ArrayType, BinaryType, LongType

from wordahead.functions.batches import to_list_array, list_lengths
from wordahead.functions.text import decode_utf8, is_only_spaces
from wordahead.runtime import broadcast, require_broadcastable

# The published cl100k_base pre-tokenization pattern. BPE merges apply to each match separately.
SPLIT_PATTERN = (
    r"(?i:'s|'t|'re|'ve|'m|'ll|'d)|[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}"
    r"| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+(?!\S)|\s+"
)
VOCAB_SIZE = 100_000
FALLBACK_ID = 0
WORD_CACHE_SIZE = 1 << 17


class Tokenizer:
    """Encodes each word independently and uses the first id of the encoding as its token.

    ``ranks`` is a BPE vocabulary ``(token_id, piece)`` whose ids are the merge ranks. Empty words,
    and words whose first id is ``vocab_size`` or more, get ``fallback_id``. The vocabulary does not
    grow with the corpus, so it is broadcast after a size check and no text is shuffled.
    """

    def __init__(
        self,
        ranks: DataFrame,
        pattern: str = SPLIT_PATTERN,
        vocab_size: int = VOCAB_SIZE,
        fallback_id: int = FALLBACK_ID,
    ):
        spark = ranks.sparkSession
        size_bytes = ranks.agg(F.sum(octet_length("piece") + 12)).first()[0]
        if size_bytes is None:
            raise ValueError("the byte-pair vocabulary is empty")
        require_broadcastable(spark, size_bytes, "the byte-pair vocabulary")
        self.ranks = ranks.select("token_id", "piece")
        self._encoder = broadcast(spark, _WordEncoder(self.ranks.toArrow(), pattern))
        self.vocab_size = vocab_size
        self.fallback_id = fallback_id

    @property
    def broadcast_ranks(self) -> DataFrame:
        """The size-checked vocabulary with a broadcast hint, so frequent tokens don't skew joins."""
        return F.broadcast(self.ranks)

    def encoding(self, word: Column) -> Column:
        """Return all token ids of a word, in order."""
        encoder = self._encoder

        @arrow_udf(ArrayType(LongType()))
        def encode_words(words: pa.Array) -> pa.Array:
            return _map_distinct_words(
                words, encoder.value.encode, pa.list_(pa.int64())
            )

        return encode_words(word)

    def token_of(self, encoding: Column) -> Column:
        """Return an encoding's first id, or ``fallback_id`` if it is empty or out of vocabulary."""
        first_id = get(encoding, 0)
        return when(first_id < self.vocab_size, first_id).when(
            encoding.isNotNull(), self.fallback_id
        )

    def token(self, word: Column) -> Column:
        """Return the token for a single word, without splitting it on spaces."""
        return arrow_udf(self._word_tokenizer(self.vocab_size), LongType())(word)

    def tokens(self, line: Column, vocab_size: int | None = None) -> Column:
        """Return one token per word in a line. ``vocab_size`` limits the ids for a smaller model."""
        tokenize_words = self._word_tokenizer(
            min(vocab_size or self.vocab_size, self.vocab_size)
        )

        @arrow_udf(ArrayType(LongType()))
        def tokenize_lines(lines: pa.Array) -> pa.Array:
            words = pc.split_pattern(lines, " ")
            tokens = tokenize_words(words.flatten())
            return to_list_array(tokens, list_lengths(words), words.is_null())

        # Split inside the UDF, since whole lines transfer to Python faster than arrays of words.
        return when(is_only_spaces(line), array()).otherwise(
            tokenize_lines(rtrim(line))
        )

    def spell(self, tokens: Column) -> Column:
        """Join the tokens' pieces with spaces and decode the result as UTF-8."""
        encoder = self._encoder

        @arrow_udf(BinaryType())
        def join_pieces(token_lists: pa.Array) -> pa.Array:
            ranks = encoder.value.ranks
            pieces = ranks["piece"].take(
                pc.index_in(token_lists.flatten(), ranks["token_id"])
            )
            row_indices = token_lists.value_parent_indices().filter(pieces.is_valid())
            counts = np.bincount(row_indices, minlength=len(token_lists))
            return pc.binary_join(
                to_list_array(pieces.drop_null().combine_chunks(), counts), b" "
            )

        return decode_utf8(join_pieces(tokens))

    def _word_tokenizer(self, vocab_size: int) -> Callable[[pa.Array], pa.Array]:
        encoder = self._encoder
        fallback_id = self.fallback_id

        def tokenize_words(words: pa.Array) -> pa.Array:
            ids = _map_distinct_words(words, encoder.value.first_id, pa.int64())
            in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, vocab_size))
            return pc.if_else(in_vocabulary, ids, fallback_id)

        return tokenize_words


def _map_distinct_words(
    words: pa.Array, func: Callable, result_type: pa.DataType
) -> pa.Array:
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(list(map(func, distinct_words)), result_type).take(encoded.indices)


class _WordEncoder:
    """The serialized vocabulary that is broadcast to executors."""

    def __init__(self, ranks: pa.Table, pattern: str):
        self._packed_ranks = pickle.dumps(ranks)
        self._pattern = regex.compile(pattern).pattern
        # tiktoken skips merging when a pre-token is itself in the vocabulary, which is wrong for
        # pieces that no merge sequence produces. Appending a sentinel that never merges avoids this.
        multibyte_pieces = ranks["piece"].filter(
            pc.greater(pc.binary_length(ranks["piece"]), 1)
        )
        mergeable_bytes = b"".join(multibyte_pieces.to_numpy())
        self._stop = next(
            (chr(byte) for byte in range(128) if byte not in mergeable_bytes), ""
        )

    @property
    def ranks(self) -> pa.Table:
        return pickle.loads(self._packed_ranks)

    @property
    def encode(self) -> Callable[[str], list[int]]:
        """A function that maps a word to all of its token ids."""
        return self._codec.encode

    @property
    def first_id(self) -> Callable[[str], int]:
        """A function that maps a word to its first token id, or to -1 if it has none."""
        return self._codec.first_id

    @cached_property
    def _codec(self) -> "_WordCodec":
        return _build_codec(self._packed_ranks, self._pattern, self._stop)


class _WordCodec(NamedTuple):
    encode: Callable[[str], list[int]]
    first_id: Callable[[str], int]


@lru_cache(maxsize=1)
def _build_codec(packed_ranks: bytes, pattern: str, sentinel: str) -> _WordCodec:
    """Build the codec and cache it per Python worker, since workers drop broadcasts between stages.

    The word caches live here too, as per-broadcast caches would accumulate across micro-batches.
    """
    ranks = pickle.loads(packed_ranks)
    splitter = regex.compile(pattern)
    pieces = ranks["piece"].to_numpy()
    ids = ranks["token_id"].to_numpy().tolist()
    codec = tiktoken.Encoding(
        "pieces",
        pat_str=r"(?s).+",
        mergeable_ranks=dict(zip(pieces, ids)),
        special_tokens={},
    )

    def apply_merges(pretoken: str) -> list[int]:
        token_ids = codec.encode_ordinary(pretoken + sentinel)
        return token_ids[:-1] if sentinel else token_ids

    @lru_cache(WORD_CACHE_SIZE)
    def encode(word: str) -> list[int]:
        return [
            token
            for pretoken in splitter.findall(word)
            for token in apply_merges(pretoken)
        ]

    @lru_cache(WORD_CACHE_SIZE)
    def first_id(word: str) -> int:
        match = splitter.search(word)
        return apply_merges(match[0])[0] if match else -1

    return _WordCodec(encode, first_id)
