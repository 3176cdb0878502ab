WITH v AS (
  SELECT id, nome, email, cidade, salario, data_cadastro, min(fetched_at) AS f, max(fetched_at) AS l
  FROM user_records WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, count(*) AS versions, timezone('UTC', min(f)) AS first_fetched_at, timezone('UTC', max(l)) AS last_fetched_at
FROM v GROUP BY id HAVING count(*) >= 2 ORDER BY id
