"""DuckDB reference queries for the expected output of the telemetry jobs."""

from wordahead.plans.neighbors_sql import finite

_DISTINCT_REPORTS_SUBQUERY = "(SELECT DISTINCT * FROM training_stats)"
WEIGHTED_LOSS_EXPR = """sum(score * examples) FILTER (isfinite(score))
          / nullif(sum(examples) FILTER (isfinite(score)), 0)"""
_ELAPSED_MS_EXPR = """floor((max(epoch_us(started_at) + 1000 * coalesce(duration_ms, 0))
                     - min(epoch_us(started_at))) / 1000)::BIGINT"""

_AVERAGES_CTE = f"""
handed_in AS (SELECT DISTINCT * FROM worker_weights WHERE examples > 0),
averages AS (
    SELECT run_id, round_no, tensor, row_no, len(copies) AS workers,
           CASE WHEN sound THEN list_transform(range(1, len(copies[1]) + 1), lambda place:
               list_avg(list_transform(copies, lambda own: own[place]::DOUBLE))) END AS vals
    FROM (SELECT run_id, round_no, tensor, row_no, list(vals) AS copies,
                 count(DISTINCT len(vals)) = 1 AND bool_and({finite("vals")}) AS sound
          FROM handed_in GROUP BY ALL)
)"""

LOSS_CURVES_SQL = f"""
SELECT run_id, epoch, round_no, count(DISTINCT worker_no) AS workers, count(*) AS minibatches,
       sum(examples)::BIGINT AS examples,
       count(*) - count(*) FILTER (isfinite(score)) AS bad_scores, {WEIGHTED_LOSS_EXPR} AS loss,
       max(learning_rate) FILTER (isfinite(learning_rate)) AS learning_rate,
       {_ELAPSED_MS_EXPR} AS elapsed_ms
FROM {_DISTINCT_REPORTS_SUBQUERY} GROUP BY run_id, epoch, round_no
"""

EPOCH_PROGRESS_SQL = f"""
SELECT *, if(elapsed_ms > 0, 1000 * examples / elapsed_ms, NULL) AS examples_per_second,
       min(loss) OVER (PARTITION BY run_id ORDER BY epoch
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
       coalesce(round(loss, 9) < round(best_before, 9), false) AS improved
FROM (SELECT run_id, epoch, sum(examples)::BIGINT AS examples, {WEIGHTED_LOSS_EXPR} AS loss,
             {_ELAPSED_MS_EXPR} AS elapsed_ms
      FROM {_DISTINCT_REPORTS_SUBQUERY} GROUP BY run_id, epoch)
"""

WORKER_TIMES_SQL = f"""
SELECT run_id, worker_no, count(*) AS rounds, sum(own)::BIGINT AS busy_ms,
       sum(longest - own)::BIGINT AS wait_ms, count(*) FILTER (own = longest) AS rounds_slowest,
       max(heap) AS peak_heap_bytes, max(native) AS peak_native_bytes
FROM (SELECT run_id, worker_no, sum(coalesce(duration_ms, 0)) AS own,
             max(own) OVER (PARTITION BY run_id, round_no) AS longest,
             max(memory.heap_bytes) AS heap, max(memory.native_bytes) AS native
      FROM {_DISTINCT_REPORTS_SUBQUERY} GROUP BY run_id, round_no, worker_no)
GROUP BY run_id, worker_no
"""

AVERAGED_WEIGHTS_SQL = f"WITH {_AVERAGES_CTE} SELECT * FROM averages"

REPLICA_DRIFT_SQL = f"""
WITH {_AVERAGES_CTE}
SELECT run_id, round_no, worker_no, count(*) AS rows_sent, count(mean.vals) AS rows_compared,
       sqrt(sum(list_sum([0] || list_transform(mean.vals, lambda x, i: (own.vals[i] - x) ** 2))))
           AS distance
FROM handed_in own JOIN averages mean USING (run_id, round_no, tensor, row_no)
GROUP BY run_id, round_no, worker_no
"""

TENSOR_STATISTICS_SQL = """
SELECT run_id, round_no, tensor, len(good) AS finite_values, len(every) - len(good) AS bad_values,
       list_avg(list_transform(good, lambda x: abs(x))) AS mean_magnitude,
       list_stddev_pop(good) AS stddev, list_min(good) AS min_value, list_max(good) AS max_value
FROM (SELECT *, list_filter(every, lambda x: isfinite(x)) AS good
      FROM (SELECT run_id, round_no, tensor, flatten(list(vals))::DOUBLE[] AS every
            FROM (SELECT DISTINCT * FROM worker_weights) GROUP BY ALL))
"""
