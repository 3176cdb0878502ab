WITH v AS (
  SELECT response_id, status, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses
), g AS (
  SELECT response_id, body FROM v
  WHERE status = 200 AND body IS NOT NULL AND json_type(body) = 'ARRAY'
), i AS (
  SELECT response_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS k FROM g
), e AS (
  SELECT response_id, CAST(k + 1 AS INTEGER) AS item, json_extract(body, '$[' || k || ']') AS el FROM i
)
SELECT response_id, item,
  CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(el, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(el, '$.nome') = 'VARCHAR' THEN json_extract_string(el, '$.nome') END AS nome,
  CASE WHEN json_type(el, '$.email') = 'VARCHAR' THEN json_extract_string(el, '$.email') END AS email,
  CASE WHEN json_type(el, '$.cidade') = 'VARCHAR' THEN json_extract_string(el, '$.cidade') END AS cidade,
  CASE WHEN json_type(el, '$.salario') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN try_cast(json_extract_string(el, '$.salario') AS DOUBLE) END AS salario,
  CASE WHEN json_type(el, '$.data_cadastro') = 'VARCHAR' THEN json_extract_string(el, '$.data_cadastro') END AS data_cadastro
FROM e
