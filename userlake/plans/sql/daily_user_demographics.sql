WITH chosen AS (
  SELECT dag_id, run_date, run_id, rows_written FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM export_runs WHERE state = 'success') WHERE rn = 1
)
SELECT c.run_date, count(*) AS users, avg(u.age) AS avg_age,
  sum(CASE WHEN u.gender = 'M' THEN 1 ELSE 0 END) AS male, sum(CASE WHEN u.gender = 'F' THEN 1 ELSE 0 END) AS female
FROM daily_users u JOIN chosen c ON u.run_id = c.run_id GROUP BY c.run_date ORDER BY 1
