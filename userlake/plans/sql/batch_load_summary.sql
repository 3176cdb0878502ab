WITH t AS (
  SELECT *,
    regexp_replace(data_cadastro, '^\s+|\s+$', '', 'g') AS _s,
    regexp_full_match(coalesce(data_cadastro, ''),
      '\s*\d{4}(-\d{2}(-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\s*') AS _ok
  FROM user_records
), p AS (
  SELECT *,
    CASE WHEN _ok THEN try_cast(CASE
      WHEN length(_s) = 4 THEN _s || '-01-01T00:00Z'
      WHEN length(_s) = 7 THEN _s || '-01T00:00Z'
      WHEN length(_s) = 10 THEN _s || 'T00:00Z'
      WHEN regexp_matches(_s, '(Z|[+-]\d{2}:\d{2})$') THEN _s
      ELSE _s || 'Z' END AS TIMESTAMPTZ) END AS _ts
  FROM t
), r AS (
  SELECT *,
    CAST(timezone('UTC', _ts) AS DATE) AS _d,
    CASE WHEN _ts IS NOT NULL THEN substr(_s, 1, 4) || '-' ||
      CASE WHEN length(_s) >= 7 THEN substr(_s, 6, 2) ELSE '01' END END AS _mes,
    CASE WHEN isnan(salario) THEN NULL ELSE salario END AS _sal,
    CASE WHEN salario <= 3000 THEN 'Baixo' WHEN salario <= 6000 THEN 'Médio'
         WHEN salario <= 10000 THEN 'Alto' ELSE 'Muito Alto' END AS _band
  FROM p
)
, d AS (
  SELECT id, nome, email, cidade, salario, data_cadastro, batch_id, fetched_at, _ts, count(*) AS n
  FROM r GROUP BY ALL
)
SELECT batch_id, timezone('UTC', min(fetched_at)) AS fetched_at, sum(n) AS rows, count(DISTINCT id) AS distinct_ids,
  sum(n) - count(*) AS repeated_rows, sum(CASE WHEN _ts IS NULL THEN n ELSE 0 END) AS unparsable_times,
  max(CAST(floor((epoch_us(fetched_at) - epoch_us(_ts)) / 86400000000.0) AS BIGINT)) AS max_lag_days
FROM d GROUP BY batch_id ORDER BY batch_id
