SELECT id, nome, email, cidade, salario, data_cadastro, batch_id,
  timezone('UTC', fetched_at) AS fetched_at, count(*) AS copies
FROM user_records GROUP BY ALL HAVING count(*) > 1
