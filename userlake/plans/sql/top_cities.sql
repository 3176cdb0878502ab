SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cidade) AS INTEGER) AS rank,
  cidade, count(*) AS count
FROM user_records WHERE cidade IS NOT NULL GROUP BY cidade
ORDER BY count DESC, cidade LIMIT 10
