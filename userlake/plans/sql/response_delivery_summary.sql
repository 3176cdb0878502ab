WITH v AS (
  SELECT requested_at, status, n_requested, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses
), a AS (
  SELECT *, coalesce(body IS NOT NULL AND json_type(body) = 'ARRAY', false) AS is_array FROM v
), c AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, status, n_requested,
    status = 200 AND is_array AS good,
    CASE WHEN status = 200 AND is_array THEN json_array_length(body) END AS n
  FROM a
)
SELECT request_date, count(*) AS responses,
  CAST(sum(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS good,
  CAST(sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS BIGINT) AS bad_status,
  CAST(sum(CASE WHEN status = 200 AND NOT good THEN 1 ELSE 0 END) AS BIGINT) AS bad_body,
  CAST(coalesce(sum(CASE WHEN good THEN n_requested END), 0) AS BIGINT) AS rows_requested,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_delivered
FROM c GROUP BY request_date ORDER BY request_date
