"""Tests for the quality classifier: feature extraction, model fitting and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_table_rows
from wordahead.llm import jobs
from wordahead.llm.additive_model import AdditiveModel, BoostingConfig
from wordahead.llm.quality import QualityClassifier
from wordahead.llm.text_features import FEATURE_NAMES, extract_text_features
from wordahead.runtime import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_extracts_expected_features_from_short_text():
    texts = pa.array([b"", b"go go go go\n\nAB 7# end."])
    actual = dict(zip(FEATURE_NAMES, extract_text_features(texts)[1]))
    expected = {
        "bytes": 23,
        "upper_case_share": 2 / 23,
        "symbol_share": 1 / 23,
        "word_mean_length": 16 / 7,
        "word_distinct_share": 4 / 7,
        "word_top_share": 4 / 7,
        "word_echo_share": 3 / 7,
        "line_max_length": 11,
        "line_full_stop_share": 1 / 2,
        "trigram_distinct_share": 4 / 5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(
        [*EDGE_CASE_TEXTS, generate_text(1, 99_000), "a b c"] * 2, pa.binary()
    ).fill_null(b"")
    unbatched = np.vstack(
        [extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert (
        np.array_equal(extract_text_features(texts), unbatched)
        and not unbatched[0].any()
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 6))
    labels = ((features[:, 1] > 0) ^ (features[:, 4] > 0)).astype(int)

    def compute_accuracy(model):
        return ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean()

    main_effects_model = AdditiveModel.fit(
        features[:3000], labels[:3000], BoostingConfig(pairs=0)
    )
    interaction_model = AdditiveModel.fit(
        features[:3000], labels[:3000], BoostingConfig(pairs=1)
    )
    assert interaction_model.terms[-1].features == (1, 4)
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(interaction_model) > 0.95
    )


def test_predicts_held_out_sample_labels(spark, sample_tables):
    scored_by_id = {
        row.doc_id: row for row in jobs.quality_scores(spark, sample_tables).collect()
    }
    assert len(scored_by_id) == len(read_table_rows(sample_tables, "documents"))
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_table_rows(sample_tables, "labels")
    held_out = [row for row in labels if scored_by_id[row["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scored_by_id[row["doc_id"]].predicted == row["quality"]
                for row in held_out
            ]
        )
        > 0.9
    )


def test_scores_edge_cases_and_capped_sample_is_independent_of_partitioning(spark):
    # Corrupt every second text to create low-quality examples.
    texts = [
        generate_text(i, 60).replace(" ", "#$ " if i % 2 else " ") for i in range(100)
    ] + EDGE_CASE_TEXTS
    corpus = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[2])])
    label_rows = [(i, 1 - i % 2) for i in range(60)] * 2 + [
        (None, 0),
        (70, None),
        (72, 5),
        (999, 0),
    ]
    labels_df = create_local_df(spark, label_rows, LABELS_SCHEMA)
    classifier = QualityClassifier.fit(corpus, labels_df, max_rows=40)
    refit_classifier = QualityClassifier.fit(
        corpus.repartition(5), labels_df.repartition(2), max_rows=40
    )
    assert classifier.influences() == refit_classifier.influences()
    scores = {row.doc_id: row.score for row in classifier.score(corpus).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(100))
    assert scores[100] == scores[101] and scores[None] == scores[2]
    filtered_rows = classifier.keep_good(corpus).collect()
    assert {row.doc_id for row in filtered_rows} == {
        i for i, score in scores.items() if score >= 0.5
    }
    assert (
        list(filtered_rows[0].asDict()) == corpus.columns
        and filtered_rows[0].score == "mine"
    )


def test_all_texts_get_neutral_score_without_labels(spark):
    corpus = documents(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = QualityClassifier.fit(
        corpus, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert {row.score for row in classifier.score(corpus).collect()} == {0.5}
