"""Predicting the next word of a prompt, and continuing a prompt word by word."""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    rtrim,
    substring_index,
)

from wordahead.functions.batches import (
    to_list_array,
    derive_columns,
    list_lengths,
    normalize_rows,
)
from wordahead.functions.cosine import rank_hits
from wordahead.functions.text import decode_utf8
from wordahead.functions.tokenizer import Tokenizer
from wordahead.models import lstm
from wordahead.models.feeds import Feed
from wordahead.models.network import Network
from wordahead.models.scoring import (
    TOP_K,
    ForwardPass,
    get_scoring_batch_size,
    score,
    share_network,
)
from wordahead.operators.embeddings import TokenVectors
from wordahead.operators.neighbors import CosineSearch
from wordahead.operators.windows import WINDOW_SIZE
from wordahead.runtime import checkpoint

CONTEXT_SIZE = WINDOW_SIZE - 1
NUM_GENERATED_WORDS = 5

# From contexts to the token that each is continued with and that token's score.
TokenSelector = Callable[[lstm.Sequences], tuple[np.ndarray, np.ndarray]]


def has_words(prompt: Column) -> Column:
    """Whether a prompt holds anything but spaces."""
    return coalesce(rtrim(prompt) != "", lit(False))


def encode_prompt(prompt: Column, tokenizer: Tokenizer, network: Network) -> Column:
    """The tokens that a network reads of a prompt: those of its last words, without padding."""
    last_words = substring_index(rtrim(prompt), " ", -CONTEXT_SIZE)
    return tokenizer.tokens(last_words, network.architecture.vocab_size)


def build_prompt_contexts(
    prompts: DataFrame, tokenizer: Tokenizer, network: Network
) -> DataFrame:
    """``(prompt_id, context)`` for each prompt that has words."""
    context = encode_prompt(col("prompt"), tokenizer, network).alias("context")
    return prompts.where(has_words(col("prompt"))).select("prompt_id", context)


def with_token_text(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``token_text``, the piece of ``token_id`` read as UTF-8; null if it has no piece."""
    texts = ranks.select("token_id", decode_utf8(col("piece")).alias("token_text"))
    return rows.join(texts, "token_id", "left")


def predict_top_tokens(contexts: DataFrame, network: Network) -> DataFrame:
    """Replace ``context`` by ``(rank, token_id, probability)`` for a token model's best guesses."""
    guesses = score(Feed(contexts), network, ["top_tokens"])
    return _explode_with_position(guesses, "top_tokens", "rank")


def predict_nearest_tokens(
    contexts: DataFrame,
    network: Network,
    vectors: TokenVectors,
    search: CosineSearch,
    k: int = TOP_K,
) -> DataFrame:
    """Replace ``context`` by ``(rank, token_id, score)`` for the prediction's nearest tokens."""
    predicted = score(Feed.through(vectors, contexts), network, ["prediction"])
    queries = predicted.withColumnRenamed("prediction", "vector").withColumn(
        "k", lit(k)
    )
    return search.nearest(queries, skip_best=False).withColumnRenamed(
        "neighbor_id", "token_id"
    )


def generate_by_probability(
    contexts: DataFrame, network: Network, steps: int = NUM_GENERATED_WORDS
) -> DataFrame:
    """Replace ``context`` by an array of ``choices``, always taking the most probable token.

    A choice holds the ``token_id`` and, as its ``score``, that token's probability.
    """
    shared = share_network(contexts.sparkSession, network.astype("float64"))

    def choose(tokens: lstm.Sequences) -> tuple[np.ndarray, np.ndarray]:
        run = ForwardPass(shared.value, tokens)
        return run.predicted, run.probability

    return _generate_in_tasks(contexts, choose, steps, get_scoring_batch_size(network))


def generate_by_similarity(
    contexts: DataFrame,
    network: Network,
    vectors: TokenVectors,
    search: CosineSearch,
    steps: int = NUM_GENERATED_WORDS,
) -> DataFrame:
    """Replace ``context`` by ``(step, token_id, score)``, always taking the closest token.

    The score is that token's cosine with the vector model's prediction.
    """
    if not vectors.fits or search.blocks is None:
        return _generate_with_joins(contexts, network, vectors, search, steps)
    shared = share_network(contexts.sparkSession, network.astype("float64"))
    matrix = vectors.matrix
    blocks = search.blocks
    width = vectors.width

    def choose(tokens: lstm.Sequences) -> tuple[np.ndarray, np.ndarray]:
        hidden = lstm.final_hidden(
            shared.value, replace(tokens, items=matrix.value[tokens.items])
        )
        queries = normalize_rows(lstm.compute_outputs(shared.value, hidden))
        one_each = np.ones(len(tokens), int)
        rows, token_ids, cosines = blocks.value[width].candidates(queries, one_each)
        best = rank_hits(rows, token_ids, cosines) == 1
        return token_ids[best], cosines[best]

    continued = _generate_in_tasks(
        contexts, choose, steps, get_scoring_batch_size(network)
    )
    return _explode_with_position(continued, "choices", "step")


def _generate_in_tasks(
    contexts: DataFrame, choose: TokenSelector, steps: int, at_once: int
) -> DataFrame:
    def generate(batch: pa.RecordBatch) -> list[pa.Array]:
        known = list_lengths(batch["context"])
        padded = np.full((batch.num_rows, CONTEXT_SIZE), -1)
        padded[np.arange(CONTEXT_SIZE, 0, -1) <= known[:, None]] = batch[
            "context"
        ].flatten()
        chosen = np.empty((len(known), steps), np.int64)
        scores = np.empty((len(known), steps))
        for step in range(steps):
            # Popular prompts are equal from the start, and many continuations soon run together.
            distinct, copies = np.unique(padded, axis=0, return_inverse=True)
            filled = distinct >= 0
            tokens = lstm.Sequences.consecutive(distinct[filled], filled.sum(axis=1))
            parts = [
                choose(tokens[at : at + at_once])
                for at in range(0, len(tokens), at_once)
            ]
            best, best_scores = map(np.concatenate, zip(*parts))
            chosen[:, step], scores[:, step] = best[copies], best_scores[copies]
            padded = np.column_stack([padded[:, 1:], chosen[:, step]])
        fields = [chosen.ravel(), pa.array(scores.ravel(), from_pandas=True)]
        choices = pa.StructArray.from_arrays(fields, names=["token_id", "score"])
        return [to_list_array(choices, np.full(len(known), steps))]

    added = "choices array<struct<token_id: long, score: double>>"
    return derive_columns(contexts, generate, added, ["context"])


def _generate_with_joins(
    contexts: DataFrame,
    network: Network,
    vectors: TokenVectors,
    search: CosineSearch,
    steps: int,
) -> DataFrame:
    """One distributed search per step, for a matrix that no task can hold."""
    key = [name for name in contexts.columns if name != "context"]
    longer = array_append("context", col("token_id"))
    kept = least(array_size(longer), lit(CONTEXT_SIZE))
    contexts, choices = checkpoint(contexts), []
    for step in range(1, steps + 1):
        best = predict_nearest_tokens(contexts, network, vectors, search, k=1)
        chosen = checkpoint(best.join(contexts, key))
        choices.append(
            chosen.select(*key, lit(step).alias("step"), "token_id", "score")
        )
        contexts = chosen.select(*key, F.slice(longer, -kept, kept).alias("context"))
    return reduce(lambda left, right: left.union(right), choices)


def _explode_with_position(rows: DataFrame, structs: str, number: str) -> DataFrame:
    """Replace an array of structs by one row per struct, numbered from 1."""
    others = [name for name in rows.columns if name != structs]
    exploded = rows.select(*others, posexplode(structs).alias("_place", "_item"))
    return exploded.select(*others, (col("_place") + 1).alias(number), "_item.*")
