WITH v AS (
  SELECT response_id, status, n_requested, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses
), c AS (
  SELECT *, coalesce(body IS NOT NULL AND json_type(body) = 'ARRAY', false) AS is_array FROM v
)
SELECT response_id, status, n_requested,
  CASE WHEN status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM c WHERE status <> 200 OR NOT is_array
