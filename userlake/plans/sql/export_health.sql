WITH chosen AS (
  SELECT dag_id, run_date, run_id, rows_written FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM export_runs WHERE state = 'success') WHERE rn = 1
),
kept AS (SELECT c.dag_id, count(*) AS n FROM daily_users u JOIN chosen c ON u.run_id = c.run_id GROUP BY c.dag_id),
per AS (SELECT dag_id, run_date, sum(CASE WHEN state = 'success' THEN 1 ELSE 0 END) AS ok,
  sum(CASE WHEN state = 'failed' THEN 1 ELSE 0 END) AS failed FROM export_runs GROUP BY dag_id, run_date),
dag AS (SELECT dag_id, count(*) AS days, sum(CASE WHEN ok > 0 THEN 1 ELSE 0 END) AS successful_days,
  sum(failed) AS failed_tries, sum(CASE WHEN ok >= 2 THEN 1 ELSE 0 END) AS rerun_days FROM per GROUP BY dag_id)
SELECT d.dag_id, d.days, CAST(d.successful_days AS BIGINT) AS successful_days, CAST(d.failed_tries AS BIGINT) AS failed_tries,
  CAST(d.rerun_days AS BIGINT) AS rerun_days, coalesce(k.n, 0) AS rows_kept
FROM dag d LEFT JOIN kept k ON d.dag_id = k.dag_id ORDER BY 1
