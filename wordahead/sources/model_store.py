"""Validate, load and save networks.

A *weights table* holds any number of models as ``(model_name, tensor, row_no, vals)``. A *model
store* holds a single model and records its architecture and optimizer state with each commit.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, col, expr, lit, map_from_arrays, when

from wordahead.functions.batches import from_matrix
from wordahead.functions.vectors import all_finite
from wordahead.models.network import Architecture, Network, OptimizerState
from wordahead.runtime import (
    get_broadcast_limit,
    run_concurrently,
    require_broadcastable,
)
from wordahead.sources.commits import Commit, TransactionalTableStore

REQUIRED_TENSORS = ("lstm_w", "lstm_rw", "lstm_b", "out_w", "out_b")
TENSORS = ("embedding", *REQUIRED_TENSORS)
WEIGHT_COLUMNS = ["tensor", "row_no", "vals"]
BYTES_PER_FILE = 2 << 20


def describe_models(weights_df: DataFrame) -> DataFrame:
    """Return each model's kind, dimensions, parameter count and validation status.

    The status is ``missing_tensor``, ``bad_shape``, ``not_finite`` or ``ok``. Tensors with
    unrecognized names are ignored.
    """
    is_known = col("tensor").isin(*TENSORS)
    # Row numbers are unique, so their min and max are enough to detect gaps.
    tensors_df = weights_df.groupBy(
        "model_name", when(is_known, col("tensor")).alias("tensor")
    ).agg(
        expr("int(count(*)) AS height"),
        expr("""if(min(row_no) = 0 AND max(row_no) = count(*) - 1
                      AND min(size(vals)) = max(size(vals)),
                  max(size(vals)), -1) AS width"""),
        expr("sum(size(vals)) AS elements"),
        bool_and(all_finite(col("vals"))).alias("finite"),
    )
    shapes_df = tensors_df.groupBy("model_name").agg(
        *(
            expr(
                f"max(struct(height, width)) FILTER (WHERE tensor = '{tensor}') AS {tensor}"
            )
            for tensor in TENSORS
        ),
        expr(
            "coalesce(sum(elements) FILTER (WHERE tensor IS NOT NULL), 0) AS parameters"
        ),
        expr("bool_and(finite OR tensor IS NULL) AS finite"),
    )
    return shapes_df.selectExpr(
        "model_name",
        "if(embedding IS NULL, 'vector', 'token') AS kind",
        "coalesce(lstm_w.height, 0) AS embedding_dim",
        "coalesce(lstm_rw.height, 0) AS hidden_size",
        "embedding.height AS vocab_size",
        "parameters",
        f"""CASE WHEN {" OR ".join(f"{tensor} IS NULL" for tensor in REQUIRED_TENSORS)}
                 THEN 'missing_tensor'
                 WHEN lstm_w.width != 4 * lstm_rw.height
                   OR lstm_rw.width != lstm_w.width
                   OR lstm_b.height != 1 OR lstm_b.width != lstm_w.width
                   OR out_w.height != coalesce(embedding.height, lstm_w.height)
                   OR out_w.width != lstm_rw.height
                   OR out_b.height != 1 OR out_b.width != out_w.height
                   OR embedding.width != lstm_w.height
                 THEN 'bad_shape'
                 WHEN NOT finite THEN 'not_finite'
                 ELSE 'ok' END AS status""",
    )


def describe_valid_models(weights_df: DataFrame) -> DataFrame:
    """Return the rows of ``describe_models`` whose status is ``ok``."""
    return describe_models(weights_df).filter(col("status") == "ok")


def load_network(weights_df: DataFrame, name: str) -> Network:
    """Load one model from a weights table, raising an error if it is missing or invalid."""
    model_df = weights_df.filter(col("model_name") == name)
    descriptions = describe_models(model_df).collect()
    if not descriptions:
        raise LookupError(f"there is no model named {name!r}")
    if descriptions[0].status != "ok":
        raise ValueError(f"model {name!r} cannot be used: {descriptions[0].status}")
    return _fetch(model_df, descriptions)[name]


def load_network_groups(
    weights_df: DataFrame, condition: Column
) -> Iterator[dict[str, Network]]:
    """Yield valid models whose description matches ``condition``, grouped to fit one broadcast."""
    group = []
    for description in describe_valid_models(weights_df).filter(condition).collect():
        if group and _estimate_size_bytes([*group, description]) > get_broadcast_limit(
            weights_df.sparkSession
        ):
            yield _fetch(weights_df, group)
            group = []
        group.append(description)
    if group:
        yield _fetch(weights_df, group)


def extract_embedding_layer(weights_df: DataFrame) -> DataFrame:
    """Return a token model's embeddings as ``(token_id, embedding)``, keeping any extra columns."""
    embedding_df = weights_df.filter(col("tensor") == "embedding").drop("tensor")
    return embedding_df.withColumn(
        "row_no", col("row_no").cast("long")
    ).withColumnsRenamed({"row_no": "token_id", "vals": "embedding"})


def network_to_weights_df(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to a DataFrame of ``(tensor, row_no, vals)``."""
    num_files = 1 + network.weights.nbytes // BYTES_PER_FILE
    return spark.createDataFrame(network.to_rows()).coalesce(num_files)


def network_to_embeddings_df(spark: SparkSession, network: Network) -> DataFrame:
    """Return ``(token_id, embedding)`` for each token in a token model's softmax output."""
    token_ids = network.token_of(np.arange(network.architecture.output_size))
    columns = {
        "token_id": token_ids,
        "embedding": from_matrix(network["embedding"][token_ids]),
    }
    return spark.createDataFrame(pa.table(columns))


class ModelStore(TransactionalTableStore):
    """Stores one model at a local path or remote URI. The latest commit is the current version."""

    def save(
        self,
        network: Network,
        tables: Mapping[str, DataFrame] | None = None,
        details: Mapping[str, Any] | None = None,
        number: int | None = None,
        replaces: bool = True,
    ) -> None:
        """Save weights, architecture and optimizer state, plus any extra tables and metadata."""
        metadata = _build_model_metadata(network.architecture, network.optimizer)
        if network.output_tokens is not None:
            metadata["output_tokens"] = network.output_tokens.tolist()
        self.commit(
            {"weights": network_to_weights_df(self.spark, network), **(tables or {})},
            number=number,
            replaces=replaces,
            details={**(details or {}), **metadata},
        )

    def load(self) -> Network:
        """Load the saved network, validating that its weights are complete."""
        commit = self.saved()
        architecture = Architecture(**commit.details["architecture"])
        require_broadcastable(
            self.spark, 8 * architecture.parameters, f"the model in {self}"
        )
        network = Network.from_rows(
            architecture, self.read("weights", [commit]).toArrow()
        )
        output_tokens = commit.details.get("output_tokens")
        return replace(
            network,
            output_tokens=None if output_tokens is None else np.array(output_tokens),
            optimizer=OptimizerState(**commit.details["optimizer"]),
        )

    def weights(self) -> DataFrame:
        """Return the saved weights as ``(tensor, row_no, vals)``."""
        return self.read("weights", [self.saved()]).select(WEIGHT_COLUMNS)

    def token_vectors(self) -> DataFrame:
        """Return the saved token model's full embedding layer as ``(token_id, embedding)``."""
        return extract_embedding_layer(self.weights())

    def details(self) -> Mapping[str, Any]:
        return self.saved().details

    def saved(self) -> Commit:
        """Return the latest commit, raising ``FileNotFoundError`` if no model has been saved."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"no model has been saved in {self}")
        return commit


def save_models(weights_df: DataFrame, root: str) -> dict[str, ModelStore]:
    """Save each valid model in a weights table to its own store under ``root``.

    All models share one distributed write; only their descriptions are collected to the driver.
    """
    spark = weights_df.sparkSession
    data_id = uuid.uuid4().hex
    descriptions = describe_valid_models(weights_df).collect()
    dir_names = {
        row.model_name: _to_safe_dir_name(row.model_name) for row in descriptions
    }
    if not dir_names:
        return {}
    dir_col = map_from_arrays(lit(list(dir_names)), lit(list(dir_names.values())))[
        col("model_name")
    ]
    # The partition layout matches the path where each model's store expects its commit data.
    partition_cols = {"model": dir_col, "data": lit(data_id), "table": lit("weights")}
    valid_df = weights_df.filter(col("model_name").isin(list(dir_names))).select(
        "model_name", *WEIGHT_COLUMNS
    )
    valid_df.withColumns(partition_cols).write.mode("append").partitionBy(
        *partition_cols
    ).parquet(root)

    def publish_model(description: Row) -> ModelStore:
        store = ModelStore(spark, f"{root}/model={dir_names[description.model_name]}")
        metadata = _build_model_metadata(
            _build_architecture(description), OptimizerState()
        )
        store.publish(
            data_id, {"weights": valid_df.schema}, replaces=True, details=metadata
        )
        return store

    return dict(
        zip(
            dir_names,
            run_concurrently(
                spark, *(partial(publish_model, row) for row in descriptions)
            ),
        )
    )


def _fetch(weights_df: DataFrame, descriptions: Sequence[Row]) -> dict[str, Network]:
    names = [description.model_name for description in descriptions]
    require_broadcastable(
        weights_df.sparkSession,
        _estimate_size_bytes(descriptions),
        f"model {names[0]!r}",
    )
    table = weights_df.filter(
        col("model_name").isin(names) & col("tensor").isin(*TENSORS)
    ).toArrow()
    return {
        name: Network.from_rows(
            _build_architecture(row), table.filter(pc.field("model_name") == name)
        )
        for name, row in zip(names, descriptions)
    }


def _estimate_size_bytes(descriptions: Sequence[Row]) -> int:
    return 8 * sum(description.parameters for description in descriptions)


def _build_architecture(description: Row) -> Architecture:
    dim = description.embedding_dim
    vocab_size = description.vocab_size
    return Architecture(dim, description.hidden_size, vocab_size or dim, vocab_size)


def _build_model_metadata(
    architecture: Architecture, optimizer: OptimizerState
) -> dict[str, Any]:
    return {"architecture": asdict(architecture), "optimizer": asdict(optimizer)}


def _to_safe_dir_name(name: str) -> str:
    """Sanitize a model name into a portable directory name, appending a hash to avoid collisions."""
    sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name)[:64]
    return f"{sanitized}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"
