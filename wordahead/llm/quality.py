"""Document quality classifier: an additive model over text features, trained on labelled rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from wordahead.functions.batches import derive_columns, from_matrix
from wordahead.llm.additive_model import AdditiveModel, BoostingConfig
from wordahead.llm.frames import pack_columns, unpack_columns, encode_utf8
from wordahead.llm.text_features import FEATURE_NAMES, extract_text_features
from wordahead.runtime import distribute_package

MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        config: BoostingConfig = BoostingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "QualityClassifier":
        """Train on at most ``max_rows`` labelled documents, sampled by a hash of their id.

        ``max_rows`` also bounds what is broadcast and collected; texts are not shuffled.
        Labels other than 0 and 1, and rows with a null id, are ignored. Duplicate rows count once.
        With no training data, every text scores 0.5.
        """
        doc_id = col(id_column).alias("id")
        label = col(label_column).alias("label")
        valid_labels = labels.select(doc_id, label).filter(
            "id IS NOT NULL AND label IN (0, 1)"
        )
        valid_labels = valid_labels.distinct()
        id_hash = xxhash64("id")
        # Downsample before the limit so that each partition does not send max_rows to a single task.
        downsampled = valid_labels.filter(
            pmod(id_hash, max(valid_labels.count() // (2 * max_rows), 1)) == 0
        )
        train_labels = downsampled.orderBy(id_hash, "label").limit(max_rows)
        texts = documents.select(doc_id, encode_utf8(text_column).alias("data"))
        with_features = derive_columns(
            texts.join(broadcast(train_labels), "id"),
            lambda batch: [from_matrix(extract_text_features(batch["data"]))],
            "features array<double>",
            dropped=["data"],
        )
        sample = (
            with_features.distinct()
            .orderBy(*with_features.columns)
            .limit(max_rows)
            .toArrow()
        )
        features = np.asarray(sample["features"].combine_chunks().flatten())
        features = features.reshape(-1, len(FEATURE_NAMES))
        return cls(AdditiveModel.fit(features, sample["label"].to_numpy(), config))

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability of label 1, based only on the full text.

        A null text is scored as an empty string. No rows are shuffled.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(extract_text_features(texts)))

        distribute_package(documents.sparkSession)
        scored = pack_columns(
            documents, score=predict_probability(encode_utf8(text_column))
        )
        return unpack_columns(scored, {"score": col("score")})

    def keep_good(
        self, documents: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        scored = self.score(pack_columns(documents, text=col(text_column)))
        return unpack_columns(scored.filter(col("score") >= threshold))

    def influences(self) -> dict[str, float]:
        """Return each term's importance (its log-odds range), keyed by its feature names."""
        return {
            " x ".join(FEATURE_NAMES[f] for f in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }
