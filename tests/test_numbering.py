"""Tests for running totals (against a window function), row numbering and batch bounds."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, spark_partition_id, when

from tests.support import assert_same_rows
from wordahead.operators.examples import compute_batch_bounds
from wordahead.operators.numbering import with_row_number, with_running_total
from wordahead.runtime import create_local_df


@pytest.fixture
def skewed(spark):
    """Synthetic skewed data in which the null group key is the hot key."""
    group_key = when(col("id") % 2 == 1, col("id") % 97)
    return spark.range(-9000, 9000).select(
        group_key.alias("group"), expr("id * 7 AS place"), expr("abs(id % 5) AS weight")
    )


@pytest.mark.parametrize(("sampled", "limit"), [(True, 1 << 20), (True, 1), (False, 1)])
def test_running_total_matches_window_function(
    skewed, limit_broadcasts, sampled, limit
):
    limit_broadcasts(limit)
    group_window = Window.partitionBy("group")
    expected_df = skewed.withColumns(
        {
            "before": F.sum("weight").over(group_window.orderBy("place"))
            - col("weight"),
            "total": F.sum("weight").over(group_window),
        }
    )
    range_bucket = None if sampled else floor(col("place") / 1000)
    assert_same_rows(
        with_running_total(skewed, ["place"], col("weight"), ["group"], range_bucket),
        expected_df,
    )


def test_hot_key_gets_consecutive_row_numbers_across_partitions(skewed, configure):
    # Simulate input whose size Spark cannot estimate until after the shuffle.
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    numbered_df = with_row_number(skewed, "n", ["place"], ["group"])
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    hot_key_rows = sorted(
        (row for row in rows if row.group is None), key=lambda row: row.place
    )
    assert [row.n for row in hot_key_rows] == list(range(len(hot_key_rows)))
    assert len({row.task for row in hot_key_rows}) >= 4


@pytest.mark.parametrize(
    ("examples", "sizes"),
    [(3, [1] * 3), (16, [2] * 8), (17, [2] * 8 + [1]), (23, [2] * 11 + [1])],
)
def test_batch_bounds_cover_all_examples(spark, examples, sizes):
    lines_df = create_local_df(
        spark, [(0, " ".join(["word"] * (examples + 4)))], "line_no long, line string"
    )
    batches = compute_batch_bounds(lines_df, ["line_no"]).orderBy("batch_no").collect()
    assert [batch.examples for batch in batches] == sizes
    assert [batch.last_pos - batch.first_pos + 1 for batch in batches] == sizes
