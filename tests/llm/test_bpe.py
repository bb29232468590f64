"""Tests for the batched BPE codec, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import os
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_table_rows
from wordahead.llm import bpe, jobs
from wordahead.runtime import create_local_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aaabnst'.!  \t\n\r0129Σςİẞǅẹ́́ \u0085 　\x1c​﻿한하😀½",
    *("'ll", "'RE", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
# Python and tokenizers use different Unicode versions, so sample older characters they agree on.
stable_unicode_chars = st.sampled_from(
    [c for c in map(chr, range(0x3400)) if unicodedata.ucd_3_2_0.category(c) != "Cn"]
)
texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | stable_unicode_chars, max_size=40
).map("".join)


@cache
def tokenizers(name: str) -> tuple[bpe.BytePairCodec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return bpe.BytePairCodec.load(path), Tokenizer.from_file(str(path))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(batch=st.lists(texts, min_size=1, max_size=8))
def test_encode_and_decode_match_reference(name, batch):
    codec, reference = tokenizers(name)
    ids = pa.concat_arrays(list(codec.encode(pa.array(batch))))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in batch
    ]
    expected = reference.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == expected


def test_sample_documents_match_reference(spark, sample_tables):
    _, reference = tokenizers(jobs.TOKENIZER_FILE)
    expected = []
    for row in read_table_rows(sample_tables, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        results = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(result.encode()).hexdigest() for result in results)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, sample_tables), expected)


def test_edge_case_rows_round_trip_exactly(spark):
    codec, _ = tokenizers("byte_bpe_50k.json")
    long_word = generate_text(1, 3000).replace(" ", "")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_word, generate_text(2, 200_000)]),
        (3, "one"),
        (None, "two"),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), codec), codec)
    expected = [(doc_id, text or "", "mine") for doc_id, text in rows]
    assert_same_rows(decoded_df.select("doc_id", "text", "`a.b`"), expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    codec, reference = tokenizers("byte_bpe_50k.json")
    partial_char_ids = reference.encode("😀").ids[:1]
    rows = enumerate([None, [], [64, None, -1, 10**12, 65], partial_char_ids])
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "id int, token_ids array<long>"), codec
    )
    assert_same_rows(
        decoded_df, enumerate(["", "", "ab", reference.decode(partial_char_ids)])
    )


def test_load_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_bytes()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        bpe.BytePairCodec.load(tmp_path / "other.json")
