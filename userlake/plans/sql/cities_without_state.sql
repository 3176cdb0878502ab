SELECT cidade, count(*) AS count FROM user_records
WHERE cidade IS NOT NULL AND CASE WHEN cidade IS NULL THEN NULL ELSE coalesce(regexp_extract(cidade, '/([A-Z]{2})$', 1), '') END = '' GROUP BY cidade ORDER BY count DESC, cidade
