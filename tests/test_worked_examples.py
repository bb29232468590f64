"""Test operators on small synthetic inputs with hand-computed expected results."""

from datetime import UTC, datetime, timedelta
from math import log, nan, sqrt

import pytest

from tests.support import assert_same_rows
from wordahead.functions.tokenizer import Tokenizer
from wordahead.operators import replicas, telemetry, vocabulary
from wordahead.operators.embeddings import TokenVectors
from wordahead.plans.tables import SCHEMAS
from wordahead.runtime import create_local_df

A, B, C, D, E = b"abcde"
AB, CD = 256, 257


@pytest.fixture(scope="module")
def tokenizer(spark):
    """Return a tokenizer with one token per byte plus "ab"; "cd" is out of vocabulary."""
    pieces = [*(bytes([byte]) for byte in range(256)), b"ab", b"cd"]
    return Tokenizer(
        create_local_df(spark, enumerate(pieces), SCHEMAS["bpe_ranks"]), vocab_size=CD
    )


@pytest.fixture(scope="module")
def vectors(spark):
    embeddings = {A: [1, 0], B: [0, 1], C: [4, 3], D: [3, 4], E: [-1, 0]}
    return TokenVectors(
        create_local_df(spark, embeddings.items(), SCHEMAS["token_vectors"])
    )


@pytest.fixture(scope="module")
def reports(spark):
    def make_report(
        worker, epoch, examples, score, offset_seconds, duration_ms, heap_bytes
    ):
        start = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
        return (
            1,
            worker,
            epoch,
            epoch,
            epoch,
            examples,
            score,
            0.1,
            start,
            duration_ms,
            (heap_bytes, 1),
        )

    rows = [
        make_report(0, 0, 8, 1.0, 0, 500, 10),
        make_report(1, 0, 2, 6.0, 1, 1000, 70),
        make_report(0, 1, 8, 1.5, 10, 4000, 30),
        make_report(1, 1, 8, nan, 10, None, 20),
        make_report(0, 2, 4, 1.75, 20, 0, 20),
    ]
    return create_local_df(spark, rows + rows[:1], SCHEMAS["training_stats"])


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        (0, 0, 8, [0, 0]),
        (1, 0, 1, [6, 8]),
        (2, 0, 0, [-2, 2]),
        (0, 1, 8, [nan]),
        (1, 1, 1, [0]),
    ]
    records = [
        (1, 0, worker, "w", row_no, examples, vals)
        for worker, row_no, examples, vals in rows
    ]
    return create_local_df(spark, records + records[1:2], SCHEMAS["worker_weights"])


def lines(spark, *texts: str):
    return create_local_df(
        spark, [(1, text) for text in texts], "book_id long, line string"
    )


def test_summarize_epochs(reports):
    expected = [
        (1, 0, 10, (8 * 1 + 2 * 6) / 10, 2000, 5.0, None, False),
        (1, 1, 16, 1.5, 4000, 4.0, 2.0, True),
        (1, 2, 4, 1.75, 0, None, 1.5, False),
    ]
    assert_same_rows(telemetry.summarize_epochs(reports), expected)


def test_summarize_worker_times(reports):
    expected = [(1, 0, 3, 4500, 500, 2, 30, 1), (1, 1, 2, 1000, 4000, 1, 70, 1)]
    assert_same_rows(telemetry.summarize_worker_times(reports), expected)


def test_average_weights_excludes_idle_workers(weights):
    expected = [(1, 0, "w", 0, 2, [3.0, 4.0]), (1, 0, "w", 1, 2, None)]
    assert_same_rows(replicas.average_weights(weights), expected)


def test_compute_weight_drift(weights):
    expected = [(1, 0, worker, 2, 1, 5.0) for worker in (0, 1)]
    assert_same_rows(replicas.compute_weight_drift(weights), expected)


def test_compute_tensor_statistics(weights):
    stddev = sqrt((36 + 64 + 4 + 4) / 7 - 2**2)
    expected = [(1, 0, "w", 7, 1, 18 / 7, stddev, -2.0, 8.0)]
    assert_same_rows(replicas.compute_tensor_statistics(weights), expected)


def test_count_words_per_token(spark, tokenizer):
    result_df = vocabulary.count_words_per_token(
        lines(spark, "abc ab abc a", "ac cd"), tokenizer
    )
    assert_same_rows(
        result_df, [(AB, 3, 2, "abc", 2 / 3), (A, 2, 2, "a", 0.5), (0, 1, 1, "cd", 1.0)]
    )


def test_summarize_tokenizer_loss(spark, tokenizer):
    result_df = vocabulary.summarize_tokenizer_loss(
        lines(spark, "ab  cde abab e"), tokenizer, "book_id"
    )
    assert_same_rows(result_df, [(1, 5, 1, 1, 1, 2, 1 + 0 + 2 + 2 + 1, 3 / 6)])


def test_token_bigrams_do_not_cross_lines(spark, tokenizer):
    result_df = vocabulary.count_token_bigrams(
        lines(spark, "a b a c", "a b"), tokenizer
    )
    assert_same_rows(result_df, [(A, B, 2, 2 / 3), (A, C, 1, 1 / 3), (B, A, 1, 1.0)])


def test_compute_context_baselines(spark):
    rows = [([1, 2], 3), ([1, 2], 3), ([4, 2], 5), ([4, 6], 5)]
    windows_df = create_local_df(spark, rows, "context array<long>, target long")
    expected = [
        (0, 4, 1, 2, 0.5, log(2)),
        (1, 4, 2, 3, 0.75, (2 * log(3 / 2) + log(3)) / 4),
        (2, 4, 3, 4, 1.0, 0.0),
    ]
    assert_same_rows(
        vocabulary.compute_context_baselines(windows_df, window_size=3), expected
    )
