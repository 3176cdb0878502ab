WITH d AS (
  SELECT id, nome, email, cidade, salario, data_cadastro, batch_id, fetched_at, count(*) AS n
  FROM user_records GROUP BY ALL
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, sum(n) AS rows, sum(n) - count(*) AS repeated_rows,
  CAST(sum(n) - count(*) AS DOUBLE) / sum(n) AS repeat_rate
FROM d GROUP BY 1 ORDER BY 1
