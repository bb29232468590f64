"""Test overwriting, resuming, refreshing and restoring stored examples and models."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from tests.support import assert_same_rows
from wordahead.models.network import OptimizerState, init_token_model, init_vector_model
from wordahead.plans.tables import Tables
from wordahead.runtime import create_local_df
from wordahead.sources.commits import TransactionalTableStore
from wordahead.sources.exports import export_csv
from wordahead.sources.model_store import ModelStore, load_network, save_models

EXAMPLES_SCHEMA = (
    "id long, features array<array<float>>, label array<float>, shard long"
)
MANIFEST_SCHEMA = "dataset string, file_no long, file_path string, status string"
BOOK_LINES_SCHEMA = "book_id long, line_no long, line string"


@pytest.fixture(scope="module")
def builder(spark, sample_tables):
    return Tables(spark, sample_tables).example_builder


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_partially_failed_commit_is_not_visible(spark, tmp_path):
    store = TransactionalTableStore(spark, tmp_path)
    store.commit({"good": spark.range(2)})
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        store.commit({"good": spark.range(5, 7), "other": failing_df}, replaces=True)
    assert_same_rows(store.read("good"), [(0,), (1,)])


def test_numbered_commit_is_idempotent(spark, tmp_path):
    store = TransactionalTableStore(spark, tmp_path)
    for commit_id in (0, 1, 1):
        store.commit({"rows": spark.range(commit_id, commit_id + 1)}, number=commit_id)
    assert_same_rows(store.read("rows"), [(0,), (1,)])


@pytest.mark.parametrize("precision", ["float32", "float64"])
def test_load_restores_latest_saved_model_exactly(spark, tmp_path, precision):
    network = init_token_model(50, 3, 4, output_tokens=np.array([2, 7, 49])).astype(
        precision
    )
    network = replace(
        network, weights=network.weights / 3, optimizer=OptimizerState("sgd", 0.25, 17)
    )
    ModelStore(spark, tmp_path).save(init_vector_model(2, 2))
    ModelStore(spark, tmp_path).save(network)
    restored = ModelStore(spark, tmp_path.as_uri()).load()
    assert (restored.architecture, restored.optimizer) == (
        network.architecture,
        network.optimizer,
    )
    np.testing.assert_array_equal(restored.weights, network.weights, strict=True)
    np.testing.assert_array_equal(restored.output_tokens, network.output_tokens)


def test_bulk_saved_models_load_individually(spark, awkward_tables, tmp_path):
    weights_df = Tables(spark, awkward_tables).read("model_weights")
    stores = save_models(
        weights_df.filter("model_name NOT LIKE 'next%'"), str(tmp_path)
    )
    assert {"", "twin", "Twin"} <= stores.keys() and "gap" not in stores
    for name, store in stores.items():
        np.testing.assert_array_equal(
            store.load().weights, load_network(weights_df, name).weights
        )


def test_load_rejects_missing_corrupt_and_oversized_models(
    spark, awkward_tables, tmp_path, limit_broadcasts
):
    weights_df = Tables(spark, awkward_tables).read("model_weights")
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, tmp_path / "gone").load()
    with pytest.raises(LookupError):
        load_network(weights_df, "NEXT_TOKEN")
    expected_statuses = {
        "no bias": "missing_tensor",
        "gap": "bad_shape",
        "null": "not_finite",
    }
    for name, status in expected_statuses.items():
        with pytest.raises(ValueError, match=status):
            load_network(weights_df, name)
    limit_broadcasts(1000)
    with pytest.raises(ValueError, match="takes"):
        load_network(weights_df, "next_token")


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    chars = [chr(code) for code in range(161) if code != 32] + ["\ufeff", " ", "\uffff"]
    edge_cases = ['"', "\\", ",", "\r", "\n", "\x00", "#", "a", ""]
    words = (
        chars
        + [a + b + c for a in edge_cases for b in edge_cases for c in edge_cases]
        + ["x" * 100_000]
    )
    rows = [
        (word, n, [n, 0][: n % 3], None if n % 2 else n / 7)
        for n, word in enumerate(words)
    ]
    df = create_local_df(
        spark, rows, "word string, n long, ids array<long>, score double"
    )
    assert_same_rows(export_csv(df, str(tmp_path / "words")), rows, tolerance=0)
