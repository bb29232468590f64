"""Test the scoring and generation jobs against per-example reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force as plain
from tests.brute_force import LocalTables
from tests.support import assert_same_rows, run_sql
from wordahead.models.scoring import repartition_by_context
from wordahead.plans import scoring, streams
from wordahead.plans.models_sql import MODEL_DESCRIPTIONS_SQL

# Large enough to broadcast the stored vector model, but not the pretrained vectors.
LOW_BROADCAST_LIMIT = 3 << 20


def top_token_ids(probs: np.ndarray) -> list[int]:
    return np.argsort(-probs, kind="stable")[:5].tolist()


def reference_nearest_tokens(
    local: LocalTables, tokens: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    output = plain.forward(local.vector_model, local.vectors[tokens[-4:]])[0]
    return plain.rank_by_cosine(local.vectors, output)


def test_score_examples(spark, any_tables):
    local, expected = LocalTables(any_tables), {}
    for *key, window in local.book_windows():
        inputs = local.vectors[window[:4]]
        label = local.vectors[window[4]]
        prediction = plain.forward(local.vector_model, inputs)[0].tolist()
        expected[*key] = (
            *key,
            prediction,
            plain.loss(local.vector_model, inputs, label),
        )
    assert_same_rows(scoring.score_examples(spark, any_tables), expected.values())


def test_score_token_windows(spark, any_tables):
    local, expected = LocalTables(any_tables), []
    for sentence_id, tokens in local.small_sentences().items():
        for pos, (*context, target) in plain.sliding_windows(tokens):
            probs = plain.probabilities(local.token_model, context)
            predicted = top_token_ids(probs)[0]
            expected.append(
                (
                    sentence_id,
                    pos,
                    target,
                    predicted,
                    probs[predicted],
                    -np.log(probs[target]),
                )
            )
    assert_same_rows(scoring.score_token_windows(spark, any_tables), expected)


def test_layer_outputs(spark, any_tables):
    model = LocalTables(any_tables).token_model
    expected = [
        (
            sentence_id,
            len(tokens),
            model["embedding"][tokens].T.tolist(),
            plain.forward(model, tokens)[1].tolist(),
            4096,
            plain.probabilities(model, tokens).max(),
        )
        for sentence_id, tokens in LocalTables(any_tables).small_sentences().items()
    ]
    assert_same_rows(scoring.layer_outputs(spark, any_tables), expected)


def test_evaluate_token_model(spark, any_tables):
    local = LocalTables(any_tables)
    metrics_by_book = defaultdict(list)
    for book_id, _, _, (*context, target) in local.book_windows(vocab_size=4096):
        probs = plain.probabilities(local.token_model, context)
        top_k = top_token_ids(probs)
        metrics_by_book[book_id].append(
            (-np.log(probs[target]), target == top_k[0], target in top_k)
        )
    expected = []
    for book_id, rows in metrics_by_book.items():
        losses, top1, top5 = zip(*rows)
        mean_loss = np.mean(losses)
        expected.append(
            (book_id, len(rows), mean_loss, np.exp(mean_loss), sum(top1), sum(top5))
        )
    assert_same_rows(scoring.evaluate_token_model(spark, any_tables), expected)


def test_rank_true_next_token(spark, any_tables):
    local, expected = LocalTables(any_tables), []
    for sentence_id, pos, (*context, target) in local.known_windows():
        ranked_ids, cosines = reference_nearest_tokens(local, context)
        rank = 1 + int(np.flatnonzero(ranked_ids == target)[0])
        expected.append(
            (sentence_id, pos, target, rank, plain.nan_to_none(cosines[target]))
        )
    assert_same_rows(scoring.rank_true_next_token(spark, any_tables), expected)


def test_compare_models(spark, any_tables):
    local = LocalTables(any_tables)
    examples = local.known_examples()
    losses = {
        row["model_name"]: plain.mean_loss(local.model(row["model_name"]), examples)
        for row in run_sql(any_tables, MODEL_DESCRIPTIONS_SQL).to_pylist()
        if (row["kind"], row["status"], row["embedding_dim"]) == ("vector", "ok", 10)
    }
    ranked_names = sorted(
        losses, key=lambda name: (round(losses[name], 9), name.encode())
    )
    expected = [
        (name, len(examples), losses[name], plain.constant_loss(examples), rank)
        for rank, name in enumerate(ranked_names, 1)
    ]
    assert_same_rows(scoring.compare_models(spark, any_tables), expected)


def test_predict_next_word_batch_and_streaming(spark, any_tables):
    local, predictions = LocalTables(any_tables), []
    for prompt_id, tokens in local.prompts(vocab_size=4096).items():
        probs = plain.probabilities(local.token_model, tokens[-4:])
        for rank, token in enumerate(top_token_ids(probs), 1):
            predictions.append(
                (prompt_id, rank, token, local.texts[token], probs[token])
            )
    assert_same_rows(scoring.predict_next_word(spark, any_tables), predictions)

    top1_by_prompt = {
        row["prompt_id"]: (None, None, None) for row in local.rows("prompts")
    }
    top1_by_prompt |= {
        prompt_id: top1 for prompt_id, rank, *top1 in predictions if rank == 1
    }
    expected = [(prompt_id, *top1) for prompt_id, top1 in top1_by_prompt.items()]
    assert_same_rows(streams.stream_next_word(spark, any_tables), expected)


def test_decode_next_embedding(spark, any_tables):
    local, expected = LocalTables(any_tables), []
    for prompt_id, tokens in local.prompts().items():
        ranked_ids, cosines = reference_nearest_tokens(local, tokens)
        for rank, token in enumerate(ranked_ids[:5].tolist(), 1):
            expected.append(
                (prompt_id, rank, token, local.texts[token], cosines[token])
            )
    assert_same_rows(scoring.decode_next_embedding(spark, any_tables), expected)


def test_generate_text(spark, any_tables):
    local, expected = LocalTables(any_tables), []
    for prompt_id, tokens in local.prompts(vocab_size=4096).items():
        log_probability = 0.0
        for _ in range(5):
            probs = plain.probabilities(local.token_model, tokens[-4:])
            tokens.append(top_token_ids(probs)[0])
            log_probability += np.log(probs.max())
        continuation = " ".join(local.texts[token] for token in tokens[-5:])
        expected.append((prompt_id, tokens[-5:], continuation, log_probability))
    assert_same_rows(scoring.generate_text(spark, any_tables), expected)


def test_generate_by_embedding(spark, any_tables):
    local, expected = LocalTables(any_tables), []
    for prompt_id, tokens in local.prompts().items():
        for step in range(1, 6):
            ranked_ids, cosines = reference_nearest_tokens(local, tokens)
            tokens.append(token := int(ranked_ids[0]))
            expected.append(
                (prompt_id, step, token, local.texts[token], cosines[token])
            )
    assert_same_rows(scoring.generate_by_embedding(spark, any_tables), expected)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_examples,
        scoring.rank_true_next_token,
        scoring.decode_next_embedding,
        scoring.generate_by_embedding,
    ],
)
def test_results_unchanged_when_vectors_exceed_broadcast_limit(
    spark, awkward_tables, limit_broadcasts, job
):
    expected = job(spark, awkward_tables).toArrow()
    limit_broadcasts(LOW_BROADCAST_LIMIT)
    assert_same_rows(job(spark, awkward_tables), expected)


def test_compare_models_batches_models_exceeding_broadcast_limit(
    spark, awkward_tables, limit_broadcasts
):
    expected = scoring.compare_models(spark, awkward_tables).toArrow()
    limit_broadcasts(
        8
        * sum(
            tensor.size for tensor in LocalTables(awkward_tables).vector_model.values()
        )
    )
    assert_same_rows(scoring.compare_models(spark, awkward_tables), expected)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_examples,
        scoring.score_token_windows,
        scoring.layer_outputs,
        scoring.evaluate_token_model,
        scoring.rank_true_next_token,
        scoring.compare_models,
        scoring.predict_next_word,
        scoring.decode_next_embedding,
        scoring.generate_text,
        scoring.generate_by_embedding,
        streams.stream_next_word,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_repartition_by_context_colocates_shared_prefixes(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    windows_df = spark.range(2000).selectExpr(
        "array(id % 5, id % 7, id, id) AS context"
    )
    repartitioned_df = repartition_by_context(windows_df)
    assert repartitioned_df.columns == windows_df.columns
    rows = repartitioned_df.selectExpr(
        "context", "spark_partition_id() AS task"
    ).collect()
    assert len(rows) == 2000 and len({row.task for row in rows}) > 1
    assert len({(*row.context[:2], row.task) for row in rows}) == 35
