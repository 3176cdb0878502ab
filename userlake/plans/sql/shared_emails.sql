SELECT lower(email) AS email_key, count(DISTINCT id) AS ids, count(*) AS rows
FROM user_records WHERE id IS NOT NULL AND email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
