"""Tests for the corpus jobs: empty inputs, physical plans and the end-to-end pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from wordahead.llm import jobs
from wordahead.llm.frames import staged
from wordahead.llm.syncmers import Syncmers
from wordahead.runtime import create_local_df


@pytest.fixture(scope="module")
def empty_corpus(sample_tables, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in "documents", "embeddings", "labels", "pages":
        schema = pq.read_schema(f"{sample_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.simhash_groups,
        jobs.embedding_groups,
        jobs.quality_scores,
        jobs.substring_dedup,
        jobs.warc_archive,
        jobs.license_scan,
        jobs.line_dedup,
        jobs.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_native_operator_plans_have_no_python_udfs(spark, sample_tables):
    fingerprints_df = Syncmers().fingerprints(jobs.read_documents(spark, sample_tables))
    job_dfs = (
        job(spark, sample_tables) for job in (jobs.source_mix, jobs.license_scan)
    )
    for df in fingerprints_df, *job_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # Corrupt the first 20 texts so they serve as low-quality examples.
    texts = [
        generate_text(i, 50).replace(" ", "#$ " if i < 20 else " ") for i in range(80)
    ]
    rewrapped = "\n".join(
        [" ".join(texts[31].split()[:25]), " ".join(texts[31].split()[25:])]
    )
    texts += [
        texts[30],
        f"{generate_text(90, 50)}\n{texts[32]}!",
        rewrapped,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, "large" if i % 8 else None, 0) for i, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(create_local_df(spark, rows + rows[40:41], schema))
    labels = pa.table(
        {"doc_id": range(80), "quality": [int(i >= 20) for i in range(80)]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = staged(stage(spark, docs, str(tmp_path)), name)
        outputs.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, tokenized = (
        Counter(r.doc_id for r in out) for out in outputs
    )
    assert set(filtered) & set(range(83)) == set(range(20, 83))
    assert set(filtered) - set(line_deduped) == {80}
    (shortened,) = (row for row in outputs[1] if row.doc_id == 81)
    assert (shortened.text, shortened.n_chars) == (
        generate_text(90, 50),
        len(generate_text(90, 50)),
    )
    assert (
        set(near_deduped) & set(range(83)) == {*range(20, 80), 81}
        and near_deduped[40] == 1
    )
    assert set(mixed) < set(near_deduped) and max(mixed.values()) > 1
    assert tokenized == mixed
    assert all(
        row.n_tokens == len(row.token_ids) and row.score == "mine"
        for row in outputs[-1]
    )
