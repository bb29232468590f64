"""Tests for Poisson resampling: the inverse CDF, source proportions and shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows
from wordahead.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from wordahead.runtime import create_local_df

SOURCE_SIZES = {"web": 6000, "books": 1500, None: 400, "spam": 99, "rare": 1}
WEIGHTS = {"web": 4, "books": 3, None: 1, "rare": 2, "absent": 5}


@pytest.fixture
def corpus(spark):
    rows = [
        (i, source, None) for i, source in enumerate(Counter(SOURCE_SIZES).elements())
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string, text string")
    )


def reference_poisson_quantile(rate: float, uniform: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform) if rate else 0
    )


def test_poisson_quantile_inverts_cdf_even_when_leading_terms_underflow(spark):
    cases = list(
        enumerate(product([0.0, 0.01, 1.0, 7.5, 2000.0], [1e-9, 0.3, 0.7, 0.999999]))
    )
    input_df = create_local_df(
        spark, [(i, *case) for i, case in cases], "id int, rate double, u double"
    )
    actual_df = input_df.select("id", poisson_quantile(col("rate"), col("u")))
    assert_same_rows(
        actual_df, [(i, reference_poisson_quantile(*case)) for i, case in cases]
    )


def test_mix_matches_source_weights_with_poisson_counts_in_shuffled_order(corpus):
    rows = mix_sources(corpus, fixed_weights(WEIGHTS), epochs=1.5).toArrow().to_pylist()
    source_counts = Counter(row["source"] for row in rows)
    for source in SOURCE_SIZES:
        expected = 12000 * WEIGHTS.get(source, 0) / 10
        assert abs(source_counts[source] - expected) <= 4 * math.sqrt(expected)
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert all(
        row["copy_no"] < row["n_copies"] == copy_counts[row["doc_id"]] for row in rows
    )
    for num_copies, num_docs in Counter(
        copy_counts[doc_id] for doc_id in range(6000)
    ).items():
        probability = 0.8**num_copies / math.exp(0.8) / math.factorial(num_copies)
        assert num_docs / 6000 == pytest.approx(probability, abs=0.02)
    shuffle_keys = [row["shuffle_key"] for row in rows]
    assert shuffle_keys == sorted(set(shuffle_keys))
    assert len({row["source"] for row in rows[:100]}) == 4
    assert rows[0]["a.b"] == rows[0]["size"] == "mine" and "Rate" not in rows[0]


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def get_mixed_doc_ids(df, seed):
        return (
            mix_sources(df, tempered_weights(0.5), seed=seed).select("doc_id").toArrow()
        )

    assert (
        get_mixed_doc_ids(corpus, 1)
        == get_mixed_doc_ids(corpus.repartition(7), 1)
        != get_mixed_doc_ids(corpus, 2)
    )


def test_source_shares_can_be_weighted_by_size_column(spark):
    rows = [(1, "a", 30), (1, "a", 30), (None, "b", 20), (3, "b", None), (4, "c", None)]
    input_df = create_local_df(spark, rows, "doc_id long, source string, tokens int")
    mixed_df = mix_sources(input_df, tempered_weights(0), epochs=30, size=col("tokens"))
    rates_df = mixed_df.select("source", "target_share", "rate").distinct()
    assert_same_rows(rates_df, [("a", 0.5, 20.0), ("b", 0.5, 60.0)])


def test_empty_inputs_return_no_rows_and_negative_weights_raise(corpus):
    assert mix_sources(corpus.limit(0), tempered_weights(0.5)).isEmpty()
    assert mix_sources(corpus, fixed_weights({})).isEmpty()
    with pytest.raises(ValueError):
        fixed_weights({"web": -1})
