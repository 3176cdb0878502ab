WITH chosen AS (
  SELECT dag_id, run_date, run_id, rows_written FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM export_runs WHERE state = 'success') WHERE rn = 1
),
f AS (SELECT run_id, count(*) AS n FROM daily_users GROUP BY run_id)
SELECT c.dag_id, c.run_date, c.run_id, c.rows_written, coalesce(f.n, 0) AS rows_found
FROM chosen c LEFT JOIN f ON c.run_id = f.run_id
WHERE c.rows_written IS NULL OR c.rows_written <> coalesce(f.n, 0) ORDER BY c.run_id
