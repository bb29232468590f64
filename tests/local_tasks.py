"""Helpers for testing training tasks without Spark: random examples and memory profiling."""

import tracemalloc
from collections.abc import Callable
from dataclasses import replace

import numpy as np
from wordahead.models.lstm import Sequences
from wordahead.models.network import Network


def make_random_examples(
    network: Network, count: int, seed: int = 1
) -> tuple[Sequences, np.ndarray]:
    """Generate examples with four inputs and one target each, as token IDs or vectors."""
    rng = np.random.default_rng(seed)
    architecture = network.architecture
    if network.reads_tokens:
        items = rng.integers(architecture.output_size, size=5 * count)
    else:
        items = rng.normal(size=(5 * count, architecture.embedding_dim))
    return Sequences.consecutive(items[count:], np.full(count, 4)), items[:count]


def zeros_like(network: Network) -> Network:
    return replace(network, weights=np.zeros(len(network.weights)))


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory of ``func`` in bytes, counting only allocations made during the call."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
