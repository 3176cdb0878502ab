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
, v AS (SELECT _sal AS x FROM r WHERE _sal IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE CAST(least(floor(((x - lo) * 20.0) / (hi - lo)), 19) AS INTEGER) END AS bin_index, lo, hi
  FROM v, m
)
SELECT bin_index,
  CASE WHEN hi = lo THEN lo ELSE lo + (bin_index * (hi - lo)) / 20.0 END AS bin_start,
  CASE WHEN hi = lo THEN lo + 1 ELSE lo + ((bin_index + 1) * (hi - lo)) / 20.0 END AS bin_end,
  count(*) AS count
FROM b GROUP BY bin_index, lo, hi ORDER BY bin_index
