SELECT 'bronze_aluno' AS table_name, count(*) AS row_count FROM bronze_aluno
UNION ALL SELECT 'bronze_municipio', count(*) FROM bronze_municipio
UNION ALL SELECT 'bronze_estado', count(*) FROM bronze_estado
UNION ALL SELECT 'bronze_item', count(*) FROM bronze_item
UNION ALL SELECT 'silver_aluno', count(*) FROM silver_aluno
UNION ALL SELECT 'silver_municipio', count(*) FROM silver_municipio
UNION ALL SELECT 'silver_estado', count(*) FROM silver_estado
UNION ALL SELECT 'silver_item', count(*) FROM silver_item
UNION ALL SELECT 'gold_aluno', count(*) FROM gold_aluno
UNION ALL SELECT 'gold_indicador_municipio', count(*) FROM yearly WHERE grain = 'municipality'
UNION ALL SELECT 'gold_indicador_estado', count(*) FROM yearly WHERE grain = 'state'
UNION ALL SELECT 'gold_indicador_brasil', count(*) FROM yearly WHERE grain = 'nation'
