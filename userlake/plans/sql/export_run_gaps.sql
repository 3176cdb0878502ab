WITH b AS (SELECT dag_id, min(run_date) AS a, max(run_date) AS z FROM export_runs GROUP BY dag_id),
cal AS (SELECT dag_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS run_date FROM b),
per AS (
  SELECT dag_id, run_date, count(*) AS tries, max(CASE WHEN state = 'success' THEN 1 ELSE 0 END) AS ok,
    arg_max(state, (started_at, run_id)) AS last_state
  FROM export_runs GROUP BY dag_id, run_date
)
SELECT c.dag_id, c.run_date, coalesce(p.tries, 0) AS tries, p.last_state
FROM cal c LEFT JOIN per p ON c.dag_id = p.dag_id AND c.run_date = p.run_date
WHERE coalesce(p.ok, 0) = 0 ORDER BY 1, 2
