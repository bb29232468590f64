"""DuckDB reference queries for the corpus jobs, and SQL fragments shared with other queries."""


def words_expr(line: str) -> str:
    """Return a SQL expression that splits a line into words."""
    return f"""CASE WHEN {line} <> '' AND rtrim({line}, ' ') = '' THEN []
                    ELSE string_split(rtrim({line}, ' '), ' ') END"""


def utf16_length_expr(line: str) -> str:
    """Return a SQL expression for a line's length in UTF-16 code units."""
    return rf"(length({line}) + len(regexp_extract_all({line}, '[\x{{10000}}-\x{{10FFFF}}]')))"


def build_sentences_query(source: str) -> str:
    """Build a query for the lines in ``source`` long enough to train on, with their ``words``."""
    return f"""SELECT *, {words_expr("line")} AS words FROM {source}
               WHERE {utf16_length_expr("line")} > 20 AND len(words) > 5"""


def build_lines_query(source: str, key: str) -> str:
    """Build a query that explodes the ``text`` column into ``(key, line_no, line)`` rows."""
    return rf"""
    SELECT {key}, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM (SELECT {key}, regexp_split_to_array(text, '\r\n|\r|\n') AS parts,
                 CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END AS lines
          FROM {source})"""


def build_windows_query(source: str, key: str, list_col: str, size: int = 5) -> str:
    """Build a query that explodes ``list_col`` into ``(key, pos, context, target)`` windows."""
    return f"""
    SELECT {key}, run.pos, run.context, run.target
    FROM (SELECT {key},
                 unnest(list_transform(range(len({list_col}) - {size - 1}), lambda p: {{
                     pos: p, context: {list_col}[p + 1 : p + {size - 1}], target: {list_col}[p + {size}]
                 }})) AS run
          FROM {source})"""


# Regex patterns over hex-encoded bytes that match well-formed and truncated UTF-8 sequences.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_UTF8_CONTINUATION_BYTE}|F48.)"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_TRUNCATED_SEQUENCE = f"{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}|{_UTF8_THREE_BYTE_PREFIX}"


def decoded(content: str) -> str:
    """Return a SQL expression that decodes UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    segments = f"regexp_extract_all(hex({content}), '(?:{_UTF8_VALID_SEQUENCE})+|{_UTF8_TRUNCATED_SEQUENCE}|..')"
    replace_invalid = f"lambda run: if(regexp_matches(run, '^(?:{_UTF8_VALID_SEQUENCE})'), run, 'EFBFBD')"
    return f"decode(unhex(array_to_string(list_transform({segments}, {replace_invalid}), '')))"


FILE_LINES_CTE = rf"""
file_texts AS (
    SELECT file_path, encode(whole) = content AS readable,
           regexp_replace(whole, '^\x{{FEFF}}', '') AS text
    FROM (SELECT *, coalesce({decoded("content")}, '') AS whole
          FROM text_files WHERE content IS NOT NULL)
), file_lines AS ({build_lines_query("file_texts", "file_path")})"""

MANIFEST_CTE = """
resolved AS (
    SELECT dataset,
           CASE WHEN file_paths IS NOT NULL THEN list_filter(file_paths, lambda p: p IS NOT NULL)
                WHEN input_directory IS NULL THEN []
                WHEN train_filename IS NOT NULL THEN [input_directory || '/' || train_filename]
                ELSE (SELECT list(file_path ORDER BY encode(file_path)) FROM text_files
                      WHERE starts_with(file_path, input_directory || '/')
                        AND NOT contains(substr(file_path, length(input_directory) + 2), '/'))
           END AS paths,
           CASE WHEN file_paths IS NOT NULL THEN 'empty'
                WHEN input_directory IS NULL THEN 'no_input'
                WHEN EXISTS (FROM text_files WHERE starts_with(file_path, input_directory || '/'))
                    THEN 'empty'
                ELSE 'no_directory'
           END AS if_none
    FROM dataset_specs
), manifest AS (
    SELECT dataset, generate_subscripts(paths, 1) - 1 AS file_no, unnest(paths) AS file_path,
           'ok' AS status
    FROM resolved
    UNION ALL
    SELECT dataset, NULL, NULL, if_none FROM resolved WHERE coalesce(len(paths), 0) = 0
)"""

CORPUS_LINES_CTE = f"""{FILE_LINES_CTE}, {MANIFEST_CTE}, corpus_lines AS (
    SELECT dataset, file_no, line_no,
           row_number() OVER (PARTITION BY dataset ORDER BY file_no, line_no) - 1 AS corpus_line_no,
           line
    FROM manifest JOIN file_lines USING (file_path) JOIN file_texts USING (file_path)
    WHERE readable
)"""

MANIFEST_SQL = f"WITH {MANIFEST_CTE} SELECT * FROM manifest"

FILE_LINES_SQL = f"WITH {FILE_LINES_CTE} SELECT * FROM file_lines"

CORPUS_LINES_SQL = f"WITH {CORPUS_LINES_CTE} SELECT * FROM corpus_lines"

LINE_COUNTS_SQL = f"""
WITH {CORPUS_LINES_CTE}
SELECT dataset, count(file_path) AS files, count(*) FILTER (readable) AS files_read,
       (SELECT count(*) FROM corpus_lines l WHERE l.dataset = m.dataset) AS line_count
FROM manifest m LEFT JOIN file_texts USING (file_path)
WHERE status IN ('ok', 'empty')
GROUP BY dataset
"""

DOCUMENT_LINES_SQL = build_lines_query("documents", "doc_id")

LINE_WORDS_SQL = f"""
SELECT book_id, line_no, {words_expr("line")} AS words, len(words) AS word_count
FROM book_lines WHERE line IS NOT NULL
"""

SENTENCES_SQL = f"""
SELECT book_id, line_no, line, {utf16_length_expr("line")} AS utf16_length, len(words) AS word_count
FROM ({build_sentences_query("book_lines")})
"""

WORD_WINDOWS_SQL = build_windows_query(
    f"({LINE_WORDS_SQL})", "book_id, line_no", "words", size=4
)

NEXT_WORD_PAIRS_SQL = f"""
WITH lines AS ({DOCUMENT_LINES_SQL}), sentences AS ({build_sentences_query("lines")})
{build_windows_query("sentences", "doc_id, line_no", "words")}
"""
