"""Byte-level BPE encoding and decoding of whole corpora, from a ``tokenizer.json`` file.

Each task splits its texts into segments before the spaces between words, deduplicates the segments,
applies merges to all their words in vectorised NumPy rounds, and gathers the ids for each text.
No shuffle is needed.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from wordahead.functions.batches import to_list_array, extend_schema, list_lengths
from wordahead.llm.merge_rounds import Merges
from wordahead.llm.ragged import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    slice_by_weight,
    concat_ranges,
)
from wordahead.llm.word_splitter import WordSplitter
from wordahead.runtime import broadcast, require_broadcastable

TEXT_BYTES_PER_BATCH = 1 << 23
TOKENS_PER_BATCH = 1 << 18
SEGMENTATION_BYTES_PER_BATCH = 1 << 16


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE encoder and decoder.

    The pre-tokenization pattern must never group a visible character with a following space.
    """

    splitter: WordSplitter
    merges: Merges
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    spellings: pa.BinaryArray
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``tokenizer.json`` file. Only the driver needs access to the path."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = map(
            model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        splitter = WordSplitter.of(spec)
        vocab = model["vocab"]
        alphabet = byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )

        to_latin_1 = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(to_latin_1).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in splitter.added_ids.items()}
        word_suffix = model.get("end_of_word_suffix") or ""
        return cls(
            splitter,
            Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            np.array([vocab[character] for character in alphabet]),
            np.array([vocab[character + word_suffix] for character in alphabet]),
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
            b"" if decoder else b" ",
        )

    @property
    def size_bytes(self) -> int:
        return self.spellings.nbytes + 3 * self.merges.keys.nbytes

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode valid UTF-8 texts, yielding their token ids in batches."""
        for chunk in slice_by_weight(
            pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH
        ):
            yield from self._encode_together(texts[chunk])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        token_bytes = self.spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = lengths_to_offsets(list_lengths(ids))
        offsets -= np.searchsorted(np.flatnonzero(token_bytes.is_null()), offsets)
        texts = pc.binary_join(
            to_list_array(token_bytes.drop_null(), np.diff(offsets)), self.separator
        )
        return pa.array(
            [text.as_py().decode(errors="replace") for text in texts], pa.string()
        )

    def _encode_together(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 0x7F)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.cast(pa.string())
        codes = segments.indices.to_numpy()

        chunks = slice_by_weight(
            pc.binary_length(distinct).to_numpy(), SEGMENTATION_BYTES_PER_BATCH
        )
        encoded = [
            self._encode_each(distinct[chunk].to_pylist())
            for chunk in chunks or [slice(0)]
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        starts = lengths_to_offsets(counts)
        first_segments = np.searchsorted(boundaries, text_offsets)
        lengths = np.diff(
            lengths_to_offsets(counts.astype(np.int32)[codes])[first_segments]
        )
        for chunk in slice_by_weight(lengths, TOKENS_PER_BATCH):
            chunk_codes = codes[
                first_segments[chunk.start] : first_segments[chunk.stop]
            ]
            yield to_list_array(
                ids[concat_ranges(starts[chunk_codes], counts[chunk_codes])],
                lengths[chunk],
            )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode short texts and return their concatenated ids and the token count of each text."""
        words_by_text = self.splitter.split(texts)
        words = list(chain.from_iterable(words_by_text))
        # Treat each added token as a single-symbol word so the merges leave it unchanged.
        added_tokens = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in added_tokens:
            words[index] = "_"
        data, offsets = flatten_bytes(pa.array(words, pa.string()))
        symbols = self.byte_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self.last_byte_ids[data[last_positions]]
        symbols[last_positions[list(added_tokens)]] = list(added_tokens.values())
        ids, counts = self.merges.apply(symbols, np.diff(offsets))
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words_by_text), np.int64)
        )
        return ids, np.diff(lengths_to_offsets(counts)[word_offsets])


def encode(
    documents: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Replace the text column with ``token_ids`` and, optionally, the round-tripped ``decoded`` text.

    Null and empty texts produce no ids. Invalid UTF-8 is read as U+FFFD. Added tokens that appear
    in the text map to their ids, but none are inserted, and nothing is truncated or padded.
    """

    def encode_batch(codec: BytePairCodec, texts: pa.Array) -> Iterator[list[pa.Array]]:
        for ids in codec.encode(texts):
            yield [ids, codec.decode(ids)] if decoded else [ids]

    text = make_valid_utf8(coalesce(text_column, lit("")))
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if decoded else {}
    )
    return _transform_column(
        documents, codec, text_column, text, output_types, encode_batch
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Replace the ids column with the decoded ``text``. A null list decodes to an empty string.

    If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
    """

    def decode_batch(
        codec: BytePairCodec, ids: pa.ListArray
    ) -> Iterator[list[pa.Array]]:
        for chunk in slice_by_weight(list_lengths(ids), TOKENS_PER_BATCH):
            yield [codec.decode(ids[chunk])]

    return _transform_column(
        df, codec, ids_column, col(ids_column), {"text": "string"}, decode_batch
    )


def _transform_column(
    df: DataFrame,
    codec: BytePairCodec,
    column: str,
    input_expr: Column,
    output_types: dict[str, str],
    transform: Callable[[BytePairCodec, pa.Array], Iterator[list[pa.Array]]],
) -> DataFrame:
    """Replace ``column`` with the columns that ``transform`` yields for consecutive row slices."""
    require_broadcastable(df.sparkSession, codec.size_bytes, "the tokenizer")
    broadcast_codec = broadcast(df.sparkSession, codec)
    schema = extend_schema(
        df,
        df.drop(column, *output_types).columns,
        ", ".join(map(" ".join, output_types.items())),
    )
    input_df = df.select(
        *(col(f"`{name}`") for name in schema.names[: -len(output_types)]), input_expr
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (*passthrough, values), offset = batch.columns, 0
            for outputs in transform(broadcast_codec.value, values):
                passthrough_slices = (
                    array.slice(offset, len(outputs[0])) for array in passthrough
                )
                yield pa.record_batch(
                    [*passthrough_slices, *outputs], names=schema.names
                )
                offset += len(outputs[0])

    # Rename columns to their positions, since mapInArrow does not accept every column name.
    return input_df.toDF(*map(str, range(len(input_df.columns)))).mapInArrow(
        transform_batches, schema
    )
