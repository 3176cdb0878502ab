WITH chosen AS (
  SELECT dag_id, run_date, run_id, rows_written FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM export_runs WHERE state = 'success') WHERE rn = 1
)
SELECT c.dag_id, c.run_date, u.run_id, u.export_date, u.name, u.email, u.age, u.gender, u.location,
  CASE WHEN regexp_full_match(u.registration_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(u.registration_date AS DATE) END AS registration_date
FROM daily_users u JOIN chosen c ON u.run_id = c.run_id
