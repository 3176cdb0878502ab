WITH chosen AS (
  SELECT dag_id, run_date, run_id, rows_written FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM export_runs WHERE state = 'success') WHERE rn = 1
)
SELECT u.location, count(*) AS users, avg(u.age) AS avg_age
FROM daily_users u JOIN chosen c ON u.run_id = c.run_id GROUP BY u.location ORDER BY 1
