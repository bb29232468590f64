"""The two network types and their serialization to a table with one row per matrix row.

Both have one LSTM layer and one linear layer. A *vector model* takes vectors and predicts the next
vector. A *token model* passes token ids through its own embedding layer and predicts the next token.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordahead.functions.batches import from_matrix, list_lengths, to_matrix

VECTOR_MODEL_UNITS = 256
TOKEN_MODEL_UNITS = 128
MASKED_TOKEN_BIAS = -1e4


@dataclass(frozen=True)
class Architecture:
    """Layer dimensions of a network. ``vocab_size`` is set only for token models."""

    embedding_dim: int
    hidden_size: int
    output_size: int
    vocab_size: int | None = None

    @cached_property
    def shapes(self) -> Mapping[str, tuple[int, int]]:
        """The ``(rows, columns)`` shape of each tensor. The four gates are concatenated by column."""
        gates_dim = 4 * self.hidden_size
        embedding = (
            {"embedding": (self.vocab_size, self.embedding_dim)}
            if self.vocab_size
            else {}
        )
        return embedding | {
            "lstm_w": (self.embedding_dim, gates_dim),
            "lstm_rw": (self.hidden_size, gates_dim),
            "lstm_b": (1, gates_dim),
            "out_w": (self.output_size, self.hidden_size),
            "out_b": (1, self.output_size),
        }

    @cached_property
    def spans(self) -> Mapping[str, slice]:
        """The slice of the flat weight array that holds each tensor."""
        end_offsets = list(accumulate(map(math.prod, self.shapes.values())))
        return dict(zip(self.shapes, map(slice, [0, *end_offsets], end_offsets)))

    @property
    def parameters(self) -> int:
        return sum(map(math.prod, self.shapes.values()))


@dataclass(frozen=True)
class OptimizerState:
    """State of the plain SGD optimizer: its latest learning rate and its step count."""

    name: str = "sgd"
    learning_rate: float | None = None
    steps: int = 0


@dataclass(frozen=True, eq=False)
class Network:
    """Network weights stored in one flat array, with each tensor exposed as a view.

    If a token model's softmax covers only part of the vocabulary, ``output_tokens`` lists the
    covered token ids in ascending order.
    """

    architecture: Architecture
    weights: np.ndarray
    output_tokens: np.ndarray | None = None
    optimizer: OptimizerState = OptimizerState()

    def __getitem__(self, tensor_name: str) -> np.ndarray:
        architecture = self.architecture
        return self.weights[architecture.spans[tensor_name]].reshape(
            architecture.shapes[tensor_name]
        )

    @property
    def reads_tokens(self) -> bool:
        return self.architecture.vocab_size is not None

    def astype(self, precision: str | np.dtype) -> "Network":
        """Return a new network with the weights copied and cast to ``precision``."""
        return replace(self, weights=self.weights.astype(precision))

    def output_of(self, token_ids: np.ndarray) -> np.ndarray:
        """Map token ids to output indices."""
        if self.output_tokens is None:
            return token_ids
        indices = np.searchsorted(self.output_tokens, token_ids).clip(
            max=len(self.output_tokens) - 1
        )
        if (self.output_tokens[indices] != token_ids).any():
            raise ValueError(
                "a target is among the tokens that the model's softmax leaves out"
            )
        return indices

    def token_of(self, indices: np.ndarray) -> np.ndarray:
        """Map output indices to token ids."""
        return indices if self.output_tokens is None else self.output_tokens[indices]

    def to_rows(self) -> pa.Table:
        """Serialize the weights to a ``(tensor, row_no, vals)`` table with one row per tensor row."""
        return pa.concat_tables(
            _tensor_to_table(name, self[name]) for name in self.architecture.shapes
        )

    def upper_layers_by_token(self) -> pa.Table:
        """Serialize a token model like ``to_rows``, omitting the embedding layer.

        Outputs are indexed by token id. A token excluded from the softmax has no row in ``out_w``
        and is masked in ``out_b`` with a large negative bias, so its probability is zero.
        """
        token_ids = self.token_of(np.arange(self.architecture.output_size))
        biases = np.full(
            (1, self.architecture.vocab_size), MASKED_TOKEN_BIAS, self.weights.dtype
        )
        biases[:, token_ids] = self["out_b"]
        lstm_tables = (
            _tensor_to_table(name, self[name])
            for name in ("lstm_w", "lstm_rw", "lstm_b")
        )
        output_tables = _tensor_to_table(
            "out_w", self["out_w"], token_ids
        ), _tensor_to_table("out_b", biases)
        return pa.concat_tables([*lstm_tables, *output_tables])

    @classmethod
    def from_rows(cls, architecture: Architecture, table: pa.Table) -> "Network":
        """Deserialize a network from the output of ``to_rows``. Rows may be in any order."""
        tensors = []
        for name, shape in architecture.shapes.items():
            vals = table.filter(pc.field("tensor") == name).sort_by("row_no")["vals"]
            lengths = list_lengths(vals.combine_chunks())
            if len(lengths) != shape[0] or (lengths != shape[1]).any():
                raise ValueError(f"tensor {name} does not have the shape {shape}")
            tensors.append(to_matrix(vals.combine_chunks()).ravel())
        return cls(architecture, np.concatenate(tensors))


def init_vector_model(
    embedding_dim: int,
    hidden_size: int = VECTOR_MODEL_UNITS,
    init_std: float = 1.0,
    seed: int = 42,
) -> Network:
    """Initialize a vector model with normally distributed weights and zero biases."""
    architecture = Architecture(embedding_dim, hidden_size, output_size=embedding_dim)
    return _init_random_network(
        architecture, dict.fromkeys(("lstm_w", "lstm_rw", "out_w"), init_std), seed
    )


def init_token_model(
    vocab_size: int,
    embedding_dim: int,
    hidden_size: int = TOKEN_MODEL_UNITS,
    output_tokens: np.ndarray | None = None,
    seed: int = 42,
) -> Network:
    """Initialize a token model with small random weights, so its predictions start near uniform."""
    output_size = vocab_size if output_tokens is None else len(output_tokens)
    std_by_tensor = {
        "embedding": 0.1,
        "lstm_w": 3 / math.sqrt(embedding_dim),
        "lstm_rw": 0.5 / math.sqrt(hidden_size),
        "out_w": 0.5 / math.sqrt(hidden_size),
    }
    architecture = Architecture(embedding_dim, hidden_size, output_size, vocab_size)
    network = _init_random_network(architecture, std_by_tensor, seed)
    return replace(network, output_tokens=output_tokens)


def _tensor_to_table(
    name: str, matrix: np.ndarray, row_numbers: np.ndarray | None = None
) -> pa.Table:
    row_numbers = np.arange(len(matrix)) if row_numbers is None else row_numbers
    columns = (
        pa.repeat(name, len(matrix)),
        row_numbers.astype(np.int32),
        from_matrix(matrix),
    )
    return pa.table(list(columns), names=["tensor", "row_no", "vals"])


def _init_random_network(
    architecture: Architecture, std_by_tensor: Mapping[str, float], seed: int
) -> Network:
    rng = np.random.default_rng(seed)
    network = Network(architecture, np.zeros(architecture.parameters, np.float32))
    for name, std in std_by_tensor.items():
        network[name][:] = rng.normal(0, std, architecture.shapes[name])
    return network
