"""Test the memory usage of the tokenizer's word cache in a Python worker."""

import gc
import pickle
import sys

import pyarrow as pa

from wordahead.functions.tokenizer import WORD_CACHE_SIZE, SPLIT_PATTERN, _WordEncoder


def test_word_cache_does_not_leak_across_stages():
    ranks = pa.table(
        {"token_id": range(256), "piece": [bytes([byte]) for byte in range(256)]}
    )
    pickled_encoder = pickle.dumps(_WordEncoder(ranks, SPLIT_PATTERN))
    allocated_blocks = []
    # A busy worker allocates few container objects, so the cyclic garbage collector rarely runs.
    gc.disable()
    try:
        for stage in range(3):
            first_id = pickle.loads(pickled_encoder).first_id
            assert {first_id(f"w{stage}-{i}") for i in range(WORD_CACHE_SIZE)} == {
                ord("w")
            }
            allocated_blocks.append(sys.getallocatedblocks())
    finally:
        gc.enable()
    assert allocated_blocks[-1] - allocated_blocks[0] < WORD_CACHE_SIZE / 10
