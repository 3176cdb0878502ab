WITH v AS (
  SELECT response_id, status, n_requested, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses
), g AS (
  SELECT response_id, n_requested,
    CAST(CASE WHEN body IS NOT NULL AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS BIGINT) AS delivered
  FROM v WHERE status = 200
)
SELECT response_id, n_requested, delivered FROM g
WHERE delivered IS NOT NULL AND (n_requested IS NULL OR delivered <> n_requested) ORDER BY response_id
