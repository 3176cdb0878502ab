WITH chosen AS (
  SELECT dag_id, run_date, run_id, rows_written FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM export_runs WHERE state = 'success') WHERE rn = 1
)
SELECT u.run_id, e.state, count(*) AS rows
FROM daily_users u LEFT JOIN export_runs e ON u.run_id = e.run_id
WHERE u.run_id NOT IN (SELECT run_id FROM chosen)
GROUP BY u.run_id, e.state ORDER BY 1
