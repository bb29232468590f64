"""DuckDB reference SQL that defines the expected output of a corpus job."""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, html FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               ((('0x' || substr(digits, i // 8 * 10 + 1, 10))::BIGINT
                 >> (35 - i % 8 * 5)) & 31) + 1
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id < response_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id < response_id THEN response_id END AS refers_to
FROM hashed
"""
