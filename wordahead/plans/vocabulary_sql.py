"""DuckDB reference queries for the expected output of the vocabulary jobs."""

from wordahead.plans.corpus_sql import build_windows_query
from wordahead.plans.examples_sql import BOOK_SENTENCES_SQL, tokenized

VOCABULARY_CTE = f"""{tokenized(BOOK_SENTENCES_SQL)},
vocabulary AS (
    SELECT word, token_id, token_ids, count(*) AS frequency
    FROM uses JOIN encodings USING (word) GROUP BY ALL
), token_words AS (
    SELECT token_id, sum(frequency)::BIGINT AS occurrences, count(*) AS distinct_words,
           first(word ORDER BY frequency DESC, encode(word)) AS top_word,
           max(frequency) / sum(frequency) AS top_share
    FROM vocabulary GROUP BY token_id
)"""

WORD_FREQUENCIES_SQL = f"WITH RECURSIVE {VOCABULARY_CTE} SELECT * FROM vocabulary"

TOKEN_COLLISIONS_SQL = f"WITH RECURSIVE {VOCABULARY_CTE} SELECT * FROM token_words"

TOKENIZER_LOSS_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)}
SELECT book_id, count(*) AS words, count(*) FILTER (word = '') AS empty_words,
       count(*) FILTER (token_ids[1] >= 100000) AS capped_words,
       count(*) FILTER (token_ids[1] < 100000 AND len(token_ids) > 1) AS cut_words,
       count(*) FILTER (token_ids[1] < 100000 AND len(token_ids) = 1) AS whole_words,
       sum(len(token_ids))::BIGINT AS full_ids,
       (cut_words + whole_words) / nullif(full_ids, 0) AS kept_share
FROM uses JOIN encodings USING (word) GROUP BY book_id
"""

TOKEN_PAIRS_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)}
SELECT context[1] AS token_id, target AS next_token_id, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY context[1]) AS share
FROM ({build_windows_query("tokenized", "row_id", "tokens", size=2)})
GROUP BY context[1], target
"""

CONTEXT_BASELINES_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)},
shortened AS (
    SELECT context_size, context[5 - context_size:] AS context, target
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS context_size
          FROM ({build_windows_query("tokenized", "row_id", "tokens")}))
), counted AS (
    SELECT context_size, context, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY context_size, context) AS in_context,
           row_number() OVER (PARTITION BY context_size, context ORDER BY count(*) DESC) AS place
    FROM shortened GROUP BY context_size, context, target
)
SELECT context_size, sum(n)::BIGINT AS windows, count(DISTINCT context) AS contexts,
       (sum(n) FILTER (place = 1))::BIGINT AS best_hits, best_hits / windows AS best_accuracy,
       sum(n * ln(in_context / n)) / windows AS best_loss
FROM counted GROUP BY context_size
"""

EXACT_VOCABULARY_SIZES_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)}
SELECT book_id, count(*) AS words, count(DISTINCT word) AS distinct_words,
       count(DISTINCT token_id) AS distinct_tokens
FROM uses JOIN encodings USING (word) GROUP BY ROLLUP (book_id)
"""
