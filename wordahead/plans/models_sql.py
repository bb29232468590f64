"""DuckDB reference queries for the model storage jobs."""

from wordahead.plans.corpus_sql import decoded
from wordahead.plans.neighbors_sql import finite

MODEL_DESCRIPTIONS_SQL = f"""
WITH sizes AS (
    SELECT model_name, count(*) FILTER (tensor = 'lstm_w') AS d,
           count(*) FILTER (tensor = 'lstm_rw') AS h,
           nullif(count(*) FILTER (tensor = 'embedding'), 0) AS v
    FROM model_weights GROUP BY model_name
), layouts AS (
    SELECT *, unnest(['embedding', 'lstm_w', 'lstm_rw', 'lstm_b', 'out_w', 'out_b']) AS tensor,
           unnest([v, d, h, 1, coalesce(v, d), 1]) AS height,
           unnest([d, 4 * h, 4 * h, 4 * h, h, coalesce(v, d)]) AS width
    FROM sizes
), tensors AS (
    SELECT model_name, tensor, list(row_no ORDER BY row_no) AS row_nos,
           list(DISTINCT len(vals)) AS widths, sum(len(vals)) AS elements,
           bool_and({finite("vals")}) AS all_finite
    FROM model_weights GROUP BY model_name, tensor
)
SELECT model_name, if(v IS NULL, 'vector', 'token') AS kind, d::INTEGER AS embedding_dim,
       h::INTEGER AS hidden_size, v::INTEGER AS vocab_size,
       coalesce(sum(elements), 0)::BIGINT AS parameters,
       CASE WHEN bool_or(row_nos IS NULL AND tensor <> 'embedding') THEN 'missing_tensor'
            WHEN bool_or(row_nos <> range(height) OR widths <> [width]) THEN 'bad_shape'
            WHEN NOT bool_and(all_finite) THEN 'not_finite'
            ELSE 'ok' END AS status
FROM layouts LEFT JOIN tensors USING (model_name, tensor)
GROUP BY model_name, d, h, v
"""

RESTORED_MODELS_SQL = f"""
SELECT model_name, tensor, row_no, vals, embedding_dim, hidden_size
FROM model_weights JOIN ({MODEL_DESCRIPTIONS_SQL}) USING (model_name)
WHERE status = 'ok'
"""

EMBEDDING_LAYERS_SQL = f"""
SELECT model_name, row_no::BIGINT AS token_id, {decoded("piece")} AS token_text, vals AS embedding
FROM model_weights JOIN ({MODEL_DESCRIPTIONS_SQL}) USING (model_name)
LEFT JOIN bpe_ranks ON bpe_ranks.token_id = row_no
WHERE status = 'ok' AND tensor = 'embedding'
"""
