WITH p AS (
  SELECT lower(split_part(email, '@', 2)) AS domain, id FROM user_records
  WHERE length(email) - length(replace(email, '@', '')) = 1
)
SELECT domain, count(*) AS rows, count(DISTINCT id) AS users FROM p GROUP BY domain ORDER BY rows DESC, domain
