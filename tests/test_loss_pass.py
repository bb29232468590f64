"""Tests for per-task memory allocation during scoring."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tests.local_tasks import measure_peak_memory
from wordahead.models import lstm, scoring
from wordahead.models.feeds import Feed
from wordahead.models.network import init_token_model


def test_later_chunks_of_batch_reuse_first_chunk_buffers(monkeypatch):
    peak_bytes = []
    original_final_hidden = lstm.final_hidden

    def profile_final_hidden(network, inputs, *args):
        results = []
        peak_bytes.append(
            measure_peak_memory(
                lambda: results.append(original_final_hidden(network, inputs, *args))
            )
        )
        np.testing.assert_array_equal(
            results[0], original_final_hidden(network, inputs)
        )
        return results[0]

    monkeypatch.setattr(lstm, "final_hidden", profile_final_hidden)
    monkeypatch.setattr(
        scoring, "share_network", lambda _, network: SimpleNamespace(value=network)
    )
    monkeypatch.setattr(scoring, "derive_columns", lambda _, compute, *args: compute)
    feed = Feed(SimpleNamespace(sparkSession=None, columns=[]))
    score_batch = scoring.score(feed, init_token_model(500, 2, 256), ["loss"])
    windows = np.random.default_rng(1).integers(
        500, size=(3 * scoring.ROWS_PER_BATCH, 5)
    )
    score_batch(
        pa.record_batch({"context": windows[:, :4].tolist(), "target": windows[:, 4]})
    )
    assert len(peak_bytes) == 3 and max(peak_bytes[1:]) < peak_bytes[0] / 2
