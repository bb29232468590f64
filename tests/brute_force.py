"""Naive, unbatched reference implementations used to verify the library's results.

This module shares no code with the library.
"""

from functools import cache

import numpy as np
import regex

from tests.support import read_table_rows

PATTERN = regex.compile(
    r"(?i:'s|'t|'re|'ve|'m|'ll|'d)|[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}"
    r"| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+(?!\S)|\s+"
)

Model = dict[str, np.ndarray]


def decode_lines(content: bytes) -> list[str]:
    without_bom = content.removeprefix(b"\xef\xbb\xbf")
    return [line.decode(errors="replace") for line in without_bom.splitlines()]


def split_words(line: str) -> list[str]:
    words = line.split(" ")
    while line and words and not words[-1]:
        words.pop()
    return words


def is_sentence(line: str | None) -> bool:
    return (
        line is not None
        and len(line.encode("utf-16-le")) > 40
        and len(split_words(line)) > 5
    )


def sliding_windows(items: list | None, size: int = 5) -> list[tuple[int, list]]:
    return [
        (pos, items[pos : pos + size]) for pos in range(len(items or []) - size + 1)
    ]


def encode(word: str, ranks: dict[bytes, int]) -> list[int]:
    ids = []
    for pretoken in PATTERN.findall(word):
        pieces = [bytes([byte]) for byte in pretoken.encode()]
        while merge_candidates := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a + b in ranks
        ]:
            pos = min(merge_candidates)[1]
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
        ids += [ranks[piece] for piece in pieces]
    return ids


def model_from_rows(rows) -> Model:
    tensors = {}
    for row in sorted(rows, key=lambda row: row["row_no"]):
        tensors.setdefault(row["tensor"], []).append(row["vals"])
    return {name: np.array(values, np.float64) for name, values in tensors.items()}


def sigmoid(z: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(z / 2)) / 2


def forward(model: Model, inputs) -> tuple[np.ndarray, np.ndarray, list]:
    """Run the LSTM forward pass and return the outputs, final hidden state and step activations."""
    h = c = np.zeros(len(model["lstm_rw"]))
    steps = []
    for x in model["embedding"][inputs] if "embedding" in model else inputs:
        g, f, o, i = np.split(
            x @ model["lstm_w"] + h @ model["lstm_rw"] + model["lstm_b"][0], 4
        )
        g = np.tanh(g)
        f = sigmoid(f)
        o = sigmoid(o)
        i = sigmoid(i)
        steps.append((x, h, c, g, f, o, i))
        c = f * c + i * g
        h = o * np.tanh(c)
    return model["out_w"] @ h + model["out_b"][0], h, steps


def probabilities(model: Model, tokens: list[int]) -> np.ndarray:
    logits = forward(model, tokens)[0]
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def loss(model: Model, inputs, target) -> float:
    if "embedding" in model:
        return -np.log(probabilities(model, inputs)[target])
    output = forward(model, inputs)[0]
    norm_product = np.linalg.norm(output) * np.linalg.norm(target)
    return -(output @ target) / norm_product if norm_product else 0.0


def mean_loss(model: Model, examples: list[tuple]) -> float:
    return float(np.mean([loss(model, *example) for example in examples]))


def constant_loss(examples: list[tuple]) -> float:
    unit_labels = [label / (np.linalg.norm(label) or 1) for _, label in examples]
    return -float(np.linalg.norm(np.mean(unit_labels, axis=0)))


def vector_gradient(model: Model, examples: list[tuple]) -> Model:
    """Compute the gradient of a vector model's mean loss by backpropagation through time."""
    factors = {name: [] for name in model}
    for inputs, label in examples:
        output, h, steps = forward(model, inputs)
        output_norm = np.linalg.norm(output)
        label_norm = np.linalg.norm(label)
        d_output = np.zeros_like(output)
        if output_norm and label_norm:
            d_output = (output * (output @ label) / output_norm**2 - label) / (
                output_norm * label_norm
            )
        factors["out_w"].append((d_output, h))
        factors["out_b"].append(([1.0], d_output))
        d_h, d_c = d_output @ model["out_w"], 0
        for x, h_prev, c_prev, g, f, o, i in reversed(steps):
            tanh_c = np.tanh(f * c_prev + i * g)
            d_c = d_c + d_h * o * (1 - tanh_c**2)
            d_z = np.concatenate(
                [
                    d_c * i * (1 - g**2),
                    d_c * c_prev * f * (1 - f),
                    d_h * tanh_c * o * (1 - o),
                    d_c * g * i * (1 - i),
                ]
            )
            for name, layer_input in (
                ("lstm_w", x),
                ("lstm_rw", h_prev),
                ("lstm_b", [1.0]),
            ):
                factors[name].append((layer_input, d_z))
            d_h, d_c = model["lstm_rw"] @ d_z, d_c * f
    stacked = {name: map(np.array, zip(*pairs)) for name, pairs in factors.items()}
    return {
        name: left.T @ right / len(examples) for name, (left, right) in stacked.items()
    }


def run_averaging_round(
    model: Model, blocks: list[list], learning_rate: float, batch_size: int = 8
) -> Model:
    """Train one model replica per block with mini-batch SGD and average their parameters."""
    total = {name: np.zeros_like(values) for name, values in model.items()}
    for block in blocks:
        replica = model
        for start in range(0, len(block), batch_size):
            gradient = vector_gradient(replica, block[start : start + batch_size])
            replica = {
                name: replica[name] - learning_rate * gradient[name] for name in replica
            }
        total = {name: total[name] + replica[name] for name in total}
    return (
        {name: values / len(blocks) for name, values in total.items()}
        if blocks
        else model
    )


def rank_by_cosine(
    matrix: np.ndarray, query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices by descending cosine similarity, and each row's similarity or NaN."""
    with np.errstate(invalid="ignore"):
        cosines = (
            matrix @ query / (np.linalg.norm(matrix, axis=1) * np.linalg.norm(query))
        )
    return np.argsort(-np.nan_to_num(cosines.round(9), nan=-2), kind="stable"), cosines


def nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


@cache
class LocalTables:
    """In-memory view of a directory of tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.ranks = {row["piece"]: row["token_id"] for row in self.rows("bpe_ranks")}
        self.texts = {
            token: piece.decode(errors="replace") for piece, token in self.ranks.items()
        }
        vector_rows = sorted(
            self.rows("token_vectors"), key=lambda row: row["token_id"]
        )
        self.vectors = np.array([row["embedding"] for row in vector_rows])
        self.token_model, self.vector_model = self.model("next_token"), self.model(
            "next_embedding"
        )

    def rows(self, table: str) -> list[dict]:
        return read_table_rows(self.folder, table)

    def model(self, name: str) -> Model:
        return model_from_rows(
            row for row in self.rows("model_weights") if row["model_name"] == name
        )

    def token(self, word: str, vocab_size: int = 100_000) -> int:
        ids = encode(word, self.ranks)
        return ids[0] if ids and ids[0] < vocab_size else 0

    def tokens(self, line: str, vocab_size: int = 100_000) -> list[int]:
        return [self.token(word, vocab_size) for word in split_words(line)]

    def book_windows(
        self, vocab_size: int = 100_000
    ) -> list[tuple[int, int, int, list[int]]]:
        return [
            (row["book_id"], row["line_no"], pos, window)
            for row in self.rows("book_lines")
            if is_sentence(row["line"])
            for pos, window in sliding_windows(self.tokens(row["line"], vocab_size))
        ]

    def file_windows(self) -> list[list[int]]:
        lines = [
            line
            for row in self.rows("text_files")
            for line in decode_lines(row["content"] or b"")
        ]
        return [
            window
            for line in filter(is_sentence, lines)
            for _, window in sliding_windows(self.tokens(line))
        ]

    def known_windows(self) -> list[tuple[int, int, list[int]]]:
        return sorted(
            (row["sentence_id"], pos, window)
            for row in self.rows("token_sentences")
            for pos, window in sliding_windows(row["tokens"])
            if all(
                token is not None and 0 <= token < len(self.vectors) for token in window
            )
        )

    def known_examples(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (self.vectors[window[:4]], self.vectors[window[4]])
            for *_, window in self.known_windows()
        ]

    def small_sentences(self) -> dict[int, list[int]]:
        return {
            row["sentence_id"]: [
                t if t is not None and 0 <= t < 4096 else 0 for t in row["tokens"]
            ]
            for row in self.rows("token_sentences")
            if row["tokens"]
        }

    def prompts(self, vocab_size: int = 100_000) -> dict[int, list[int]]:
        rows = [row for row in self.rows("prompts") if (row["prompt"] or "").strip(" ")]
        return {
            row["prompt_id"]: self.tokens(row["prompt"], vocab_size) for row in rows
        }
