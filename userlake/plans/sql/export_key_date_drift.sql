WITH s AS (
  SELECT run_id, dag_id, run_date, started_at, regexp_extract(output_path, '(\d{4}-\d{2}-\d{2})', 1) AS t
  FROM export_runs WHERE state = 'success' AND output_path IS NOT NULL
), d AS (SELECT *, CASE WHEN t <> '' THEN try_cast(t AS DATE) END AS folder_date FROM s)
SELECT run_id, dag_id, run_date, timezone('UTC', started_at) AS started_at, folder_date FROM d
WHERE folder_date IS NULL OR folder_date <> CAST(run_date + INTERVAL 1 DAY AS DATE) ORDER BY run_id
