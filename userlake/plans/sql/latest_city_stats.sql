WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, batch_id DESC,
    nome DESC NULLS LAST, email DESC NULLS LAST, cidade DESC NULLS LAST,
    salario DESC NULLS LAST, data_cadastro DESC NULLS LAST) AS rn
  FROM user_records WHERE id IS NOT NULL
)
SELECT cidade, avg(CASE WHEN isnan(salario) THEN NULL ELSE salario END) AS salario_medio, count(*) AS total_usuarios
FROM k WHERE rn = 1 AND cidade IS NOT NULL GROUP BY cidade ORDER BY cidade
