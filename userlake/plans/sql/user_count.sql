SELECT count(*) AS total_usuarios FROM user_records
