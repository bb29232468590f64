"""DuckDB reference queries for the streaming jobs' final output after all input is processed."""

from wordahead.plans.corpus_sql import build_sentences_query, build_windows_query
from wordahead.plans.examples_sql import BOOK_SENTENCES_SQL, tokenized
from wordahead.plans.neighbors_sql import (
    TOKEN_REQUESTS_SQL,
    VECTOR_REQUESTS_SQL,
    build_neighbors_cte,
)
from wordahead.plans.telemetry_sql import WEIGHTED_LOSS_EXPR, _DISTINCT_REPORTS_SUBQUERY

DISTINCT_LINE_WINDOWS_SQL = f"""
WITH sentences AS ({build_sentences_query("(SELECT DISTINCT * FROM book_lines)")})
{build_windows_query("sentences", "book_id, line_no", "words")}
"""

TIMESTAMPED_VOCABULARY_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)}
SELECT word, token_id, count(*) AS frequency, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM uses JOIN encodings USING (word) GROUP BY word, token_id
"""

HOURLY_INTAKE_SQL = f"""
WITH dated AS (
    SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS hour_start, line
    FROM book_lines WHERE sent_at IS NOT NULL
)
SELECT hour_start, lines, coalesce(kept, 0) AS kept_lines, coalesce(windows, 0)::BIGINT AS examples
FROM (SELECT hour_start, count(*) AS lines FROM dated GROUP BY hour_start)
LEFT JOIN (SELECT hour_start, count(*) AS kept, sum(len(words) - 4) AS windows
           FROM ({build_sentences_query("dated")}) GROUP BY hour_start) USING (hour_start)
"""

LOSS_BY_MINUTE_SQL = f"""
SELECT run_id, time_bucket(INTERVAL 1 MINUTE, started_at) AS minute_start, count(*) AS minibatches,
       sum(examples)::BIGINT AS examples, {WEIGHTED_LOSS_EXPR} AS loss,
       coalesce(bool_or(NOT isfinite(score)), false) AS diverged
FROM {_DISTINCT_REPORTS_SUBQUERY} GROUP BY run_id, minute_start
"""

NEIGHBOR_RESPONSES_SQL = f"""
WITH {build_neighbors_cte(f"{TOKEN_REQUESTS_SQL} UNION ALL {VECTOR_REQUESTS_SQL} AND token_id IS NULL")}
SELECT request_id, rank, neighbor_id, score, if(rank IS NULL, 'invalid', 'ok') AS status
FROM neighbor_requests LEFT JOIN neighbors ON query_id = request_id
"""
