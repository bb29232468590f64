"""Test worker training steps against finite differences and independent reference models."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force as plain
from wordahead.models.lstm import Sequences, final_hidden
from wordahead.models.network import Network, init_token_model


def to_reference_model(network: Network) -> plain.Model:
    return {name: network[name] for name in network.architecture.shapes}


def to_sequences(examples: list[tuple]) -> tuple[Sequences, np.ndarray]:
    inputs, targets = zip(*examples)
    lengths = np.array(list(map(len, inputs)))
    return Sequences.consecutive(np.concatenate(inputs), lengths), np.array(targets)


def compute_weight_deltas(workers, network: Network) -> np.ndarray:
    accumulator = replace(network, weights=np.zeros_like(network.weights))
    workers.add_changes_to(accumulator)
    return accumulator.weights


def numerical_gradient(network: Network, examples: list[tuple]) -> np.ndarray:
    def compute_loss(weights: np.ndarray) -> float:
        return plain.mean_loss(
            to_reference_model(replace(network, weights=weights)), examples
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    loss_diffs = [
        compute_loss(network.weights + h) - compute_loss(network.weights - h)
        for h in perturbations
    ]
    return np.array(loss_diffs) / 2e-6


def make_vector_examples(count: int, time_steps: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    examples = [
        (rng.normal(size=(time_steps, 3)), rng.normal(size=3)) for _ in range(count)
    ]
    return [*examples[1:], (examples[0][0], np.zeros(3))]


def test_shared_prefixes_do_not_change_hidden_states():
    network = init_token_model(vocab_size=6, embedding_dim=2, hidden_size=3).astype(
        "float64"
    )
    contexts = [
        [1],
        [1, 2],
        [1],
        [1, 2, 3],
        [1, 2, 3],
        [1, 2, 4],
        [2, 2, 4],
        [1, 2, 3, 5, 5],
    ]
    inputs, _ = to_sequences([(context, 0) for context in contexts])
    expected = [
        plain.forward(to_reference_model(network), context)[1] for context in contexts
    ]
    assert final_hidden(network, inputs) == pytest.approx(np.array(expected), abs=1e-14)
