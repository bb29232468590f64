"""Test that a hot key holding a third of all rows is split across tasks."""

import pytest
from pyspark.sql import functions as F

from wordahead.operators.replicas import compute_weight_drift
from wordahead.operators.skew import distinct_without_skew, prepare_for_skew_join
from wordahead.operators.telemetry import summarize_worker_times

# Disable broadcast joins and lower the AQE thresholds so small tables trigger skew handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def rows(spark, configure):
    configure(SKEW_JOIN_CONF)
    run_id_expr = "if(id % 3 = 0, 0, id % 500) AS run_id"
    return spark.range(60_000).selectExpr(run_id_expr, "id AS worker_no")


def uses_skew_join(df, capsys) -> bool:
    assert len(df.collect()) == 60_000
    df.explain()
    return "skew=true" in capsys.readouterr().out


def test_semi_join_with_distinct_splits_hot_key(rows, capsys):
    keys_df = rows.select(F.abs("run_id").alias("run_id")).distinct()
    assert not uses_skew_join(
        rows.join(keys_df, "run_id", "left_semi").distinct(), capsys
    )
    result_df = distinct_without_skew(
        rows.join(prepare_for_skew_join(keys_df), "run_id", "left_semi")
    )
    assert uses_skew_join(result_df, capsys)


def test_worker_times_uses_skew_join_for_round_with_many_workers(rows, capsys):
    reports_df = rows.selectExpr(
        "*",
        "0 AS iteration",
        "0 AS round_no",
        "hash(worker_no) AS duration_ms",
        "struct(1 AS heap_bytes, 2 AS native_bytes) AS memory",
    )
    assert uses_skew_join(summarize_worker_times(reports_df), capsys)


def test_weight_drift_uses_skew_join_for_matrix_row_with_many_workers(rows, capsys):
    replicas_df = rows.selectExpr(
        "*",
        "run_id AS round_no",
        "string(run_id) AS tensor",
        "run_id AS row_no",
        "8 AS examples",
        "array(float(hash(worker_no))) AS vals",
    )
    assert uses_skew_join(compute_weight_drift(replicas_df), capsys)
