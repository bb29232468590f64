"""Tests for the physical plan properties that determine whether jobs scale."""

import re
import uuid

import pytest
from wordahead.plans import neighbors, scoring, tables, telemetry, vocabulary


@pytest.fixture
def plan_of(spark, sample_tables, monkeypatch, capsys):
    """Return a function that explains a job as if its tables were large enough to skip repartitioning."""
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 0)

    def get_physical_plan(job) -> str:
        job(spark, sample_tables).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        neighbors.nearest_to_vector,
        neighbors.cosine_scores,
        scoring.score_token_windows,
        scoring.rank_true_next_token,
        scoring.predict_next_word,
        scoring.generate_by_embedding,
    ],
)
def test_map_only_jobs_do_not_shuffle_and_tokenize_at_most_once(plan_of, job):
    plan = plan_of(job)
    assert not re.search(r"\bExchange", plan)
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "job",
    [
        vocabulary.token_pair_counts,
        vocabulary.context_size_baseline,
        vocabulary.approx_vocabulary_size,
        neighbors.nearest_to_token,
        neighbors.embedding_neighbor_graph,
        neighbors.word_analogy_ranks,
        scoring.score_examples,
        scoring.evaluate_token_model,
        telemetry.replica_drift,
        telemetry.worker_load,
    ],
)
def test_no_cross_join_single_partition_or_row_wise_python_udf(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )
    assert plan.count("ArrowEvalPython") <= 1


def test_context_counting_scales_partitions_with_input_size(plan_of, monkeypatch):
    monkeypatch.setattr(tables.Location, "total_bytes", lambda location: 1 << 30)
    assert "RoundRobinPartitioning(512)" in plan_of(vocabulary.context_size_baseline)
