"""DuckDB reference queries for the tokenization and example jobs, including a BPE tokenizer."""

from wordahead.plans.corpus_sql import (
    CORPUS_LINES_CTE,
    FILE_LINES_CTE,
    LINE_WORDS_SQL,
    build_sentences_query,
    build_windows_query,
    words_expr,
)

# DuckDB's regex engine has an ASCII-only \s and no lookahead, so Unicode whitespace is listed
# explicitly and the pattern's last two alternatives are implemented in SQL.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_PRETOKENIZE_PATTERN = (
    r"^(?:(?i:''s|''t|''re|''ve|''m|''ll|''d)|[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}"
    rf"| ?[^{_WHITESPACE_CHARS}\p{{L}}\p{{N}}]+[\r\n]*|[{_WHITESPACE_CHARS}]*[\r\n]+)"
)


def build_encodings_cte(words_query: str) -> str:
    """Build recursive CTEs that BPE-encode words into ``encodings(word, token_ids, token_id)``."""
    return f"""
distinct_words AS MATERIALIZED (SELECT DISTINCT word FROM ({words_query}) WHERE word IS NOT NULL),
pieces AS MATERIALIZED (SELECT token_id, hex(piece) AS piece FROM bpe_ranks),
parts(word, part_no, part, rest) AS (
    SELECT word, 0, '', word FROM distinct_words
    UNION ALL
    SELECT word, part_no + 1, taken, substr(rest, length(taken) + 1)
    FROM (SELECT *, regexp_extract(rest, '{_PRETOKENIZE_PATTERN}') AS matched,
                 regexp_extract(rest, '^[{_WHITESPACE_CHARS}]+') AS blank,
                 CASE WHEN matched <> '' THEN matched
                      WHEN blank = rest OR length(blank) = 1 THEN blank
                      ELSE left(blank, length(blank) - 1) END AS taken
          FROM parts WHERE rest <> '')
), merging(part, symbols) AS (
    SELECT DISTINCT part, regexp_extract_all(hex(encode(part)), '..') FROM parts WHERE part_no > 0
    UNION ALL
    SELECT part, symbols[:best - 1] || [symbols[best] || symbols[best + 1]] || symbols[best + 2:]
    FROM (SELECT part, symbols, arg_min(place, (token_id, place)) AS best
          FROM (SELECT *, unnest(range(1, len(symbols))) AS place FROM merging)
          JOIN pieces ON piece = symbols[place] || symbols[place + 1]
          GROUP BY part, symbols)
), part_ids AS (
    SELECT part, generate_subscripts(symbols, 1) AS place, unnest(symbols) AS piece
    FROM (SELECT part, arg_min(symbols, len(symbols)) AS symbols FROM merging GROUP BY part)
), encodings AS MATERIALIZED (
    SELECT word, coalesce(ids, []) AS token_ids, if(ids[1] < 100000, ids[1], 0) AS token_id
    FROM distinct_words
    LEFT JOIN (SELECT word, list(token_id ORDER BY part_no, place) AS ids
               FROM parts JOIN part_ids USING (part) JOIN pieces USING (piece)
               GROUP BY word) USING (word)
)"""


def tokenized(source_query: str) -> str:
    """Build CTEs ending in ``tokenized``, which adds a ``tokens`` column to ``source_query``."""
    return f"""
worded AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_query})),
uses AS (
    SELECT * EXCLUDE (words), generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM worded
), {build_encodings_cte("SELECT word FROM uses")},
tokenized AS (
    SELECT worded.*, coalesce(ids, []) AS tokens
    FROM worded
    LEFT JOIN (SELECT row_id, list(token_id ORDER BY place) AS ids
               FROM uses JOIN encodings USING (word) GROUP BY row_id) USING (row_id)
)"""


def build_examples_cte(source_query: str, key_columns: str, size: int = 5) -> str:
    """Build CTEs ending in ``examples(<key_columns>, pos, features, label)``."""
    time_steps = range(1, size)
    joins = " ".join(
        f"JOIN token_vectors v{t} ON v{t}.token_id = context[{t}]" for t in time_steps
    )
    elements = ", ".join(f"v{t}.embedding[d]" for t in time_steps)
    return f"""{tokenized(source_query)},
examples AS (
    SELECT {key_columns}, pos, list_transform(range(1, 11), lambda d: [{elements}]) AS features,
           following.embedding AS label
    FROM ({build_windows_query("tokenized", key_columns, "tokens", size)})
    {joins} JOIN token_vectors following ON following.token_id = target
)"""


BOOK_SENTENCES_SQL = build_sentences_query("book_lines")
_DISTINCT_SENTENCES_SQL = build_sentences_query(
    "(SELECT DISTINCT book_id, line_no, line FROM book_lines)"
)
_FILE_EXAMPLES_CTE = f"{FILE_LINES_CTE}, {build_examples_cte(build_sentences_query('file_lines'), 'file_path, line_no')}"
_CHECKSUM_EXPRS = """
    coalesce(sum(list_sum(list_transform(features, lambda over_time:
        list_sum(list_transform(over_time, lambda x, t: t * abs(x::DOUBLE)))))), 0) AS feature_sum,
    coalesce(sum(list_sum(list_transform(label, lambda x: abs(x::DOUBLE)))), 0) AS label_sum"""

LINE_TOKENS_SQL = f"""
WITH RECURSIVE {tokenized(LINE_WORDS_SQL)} SELECT book_id, line_no, tokens FROM tokenized
"""

TOKEN_WINDOWS_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)} {build_windows_query("tokenized", "book_id, line_no", "tokens")}
"""

TOKEN_LOOKUPS_SQL = """
SELECT sentence_id, pos, token_id, embedding, embedding IS NOT NULL AS known
FROM (SELECT sentence_id, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token_id
      FROM token_sentences)
LEFT JOIN token_vectors USING (token_id)
"""

SENTENCE_MATRICES_SQL = f"""
WITH RECURSIVE {tokenized(BOOK_SENTENCES_SQL)}
SELECT book_id, line_no, count(*) AS word_count, list(embedding ORDER BY place) AS vectors
FROM uses JOIN encodings USING (word) JOIN token_vectors USING (token_id)
GROUP BY row_id, book_id, line_no
"""

PROMPT_EXAMPLES_SQL = f"""
WITH RECURSIVE
{build_examples_cte(f"SELECT prompt_id, {words_expr('prompt')} AS words FROM prompts", "prompt_id", size=4)}
SELECT * FROM examples
"""

FILE_EXAMPLES_SQL = f"WITH RECURSIVE {_FILE_EXAMPLES_CTE} SELECT * FROM examples"

FILE_CHECKSUMS_SQL = f"""
WITH RECURSIVE {_FILE_EXAMPLES_CTE}
SELECT file_path, count(pos) AS examples, count(DISTINCT line_no) AS lines, {_CHECKSUM_EXPRS}
FROM text_files LEFT JOIN examples USING (file_path)
GROUP BY file_path
"""

EXAMPLE_YIELD_SQL = f"""
SELECT book_id, lines, coalesce(kept, 0) AS kept_lines, coalesce(words, 0)::BIGINT AS kept_words,
       kept_words - 4 * kept_lines AS examples, text_bytes, 200 * examples AS example_bytes,
       example_bytes / nullif(text_bytes, 0) AS growth
FROM (SELECT book_id, count(*) AS lines, coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes
      FROM book_lines GROUP BY book_id)
LEFT JOIN (SELECT book_id, count(*) AS kept, sum(len(words)) AS words
           FROM ({BOOK_SENTENCES_SQL}) GROUP BY book_id) USING (book_id)
"""

BATCH_BOUNDS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY book_id, line_no, pos) - 1 AS n, count(*) OVER () AS total
    FROM (SELECT book_id, line_no, unnest(range(len(words) - 4)) AS pos FROM ({_DISTINCT_SENTENCES_SQL}))
)
SELECT n // greatest(1, total // 8) AS batch_no, count(*) AS examples,
       arg_min(book_id, n) AS first_book_id, arg_min(line_no, n) AS first_line_no,
       arg_min(pos, n) AS first_pos, arg_max(book_id, n) AS last_book_id,
       arg_max(line_no, n) AS last_line_no, arg_max(pos, n) AS last_pos
FROM numbered GROUP BY batch_no
"""

SHARD_CHECKSUMS_SQL = f"""
WITH RECURSIVE {build_examples_cte(_DISTINCT_SENTENCES_SQL, "book_id, line_no")}
SELECT shard, count(*) AS examples, min(book_id) AS first_book_id, max(book_id) AS last_book_id,
       {_CHECKSUM_EXPRS}
FROM (SELECT *, (row_number() OVER (ORDER BY book_id, line_no, pos) - 1)
                    // greatest(1, count(*) OVER () // 8) AS shard
      FROM examples)
GROUP BY shard
"""

DATASET_SHARDS_SQL = f"""
WITH RECURSIVE {CORPUS_LINES_CTE},
{build_examples_cte(build_sentences_query("corpus_lines"), "dataset, file_no, line_no")}
SELECT dataset, file_no, line_no, pos,
       (row_number() OVER (PARTITION BY dataset ORDER BY file_no, line_no, pos) - 1)
           // greatest(1, count(*) OVER (PARTITION BY dataset) // 8) AS shard,
       features, label
FROM examples
"""

REFRESHED_EXAMPLES_SQL = f"""
WITH RECURSIVE {build_examples_cte(_DISTINCT_SENTENCES_SQL, "book_id, line_no")}
SELECT book_id, line_no, pos,
       row_number() OVER (PARTITION BY book_id ORDER BY line_no, pos) - 1 AS example_no,
       features, label, load_no
FROM examples
JOIN (SELECT book_id, max(if(sent_at < TIMESTAMPTZ '2025-03-08 00:00:00+00', 1, 2)) AS load_no
      FROM book_lines GROUP BY book_id) USING (book_id)
"""
