"""Tests that results are independent of session config and that scratch data uses shared storage."""

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from wordahead.plans import neighbors, scoring
from wordahead.runtime import get_shared_dir

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.inMemoryColumnarStorage.batchSize": "11",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.mark.parametrize(
    "job",
    [
        neighbors.word_analogy_ranks,
        scoring.layer_outputs,
        scoring.generate_text,
    ],
)
def test_results_are_independent_of_session_config(
    spark, sample_tables, configure, job
):
    expected = job(spark, sample_tables).toArrow()
    configure(NON_DEFAULT_SPARK_CONF)
    assert_same_rows(job(spark, sample_tables), expected, tolerance=1e-12)


def make_fake_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Build a fake YARN SparkSession that records ``setCheckpointDir`` calls in ``checkpoint_dirs``."""
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_raises_instead_of_falling_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}, []))
