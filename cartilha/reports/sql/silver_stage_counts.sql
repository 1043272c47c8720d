SELECT 'aluno' AS entidade, 'bronze' AS stage, count(*) AS row_count FROM bronze_aluno
UNION ALL SELECT 'aluno', 'deduplicated', count(*) FROM listed
UNION ALL SELECT 'aluno', 'present', count(*) FROM listed WHERE in_presenca_lp = 1
UNION ALL SELECT 'aluno', 'scored', count(*) FROM silver_aluno
UNION ALL SELECT 'municipio', 'bronze', count(*) FROM bronze_municipio
UNION ALL SELECT 'municipio', 'deduplicated', count(*) FROM silver_municipio
UNION ALL SELECT 'estado', 'bronze', count(*) FROM bronze_estado
UNION ALL SELECT 'estado', 'deduplicated', count(*) FROM silver_estado
UNION ALL SELECT 'item', 'bronze', count(*) FROM bronze_item
UNION ALL SELECT 'item', 'deduplicated', count(*) FROM silver_item
