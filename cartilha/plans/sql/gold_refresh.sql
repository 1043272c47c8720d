SELECT 'gold_aluno' AS table_name, count(*) AS row_count FROM gold_aluno
UNION ALL SELECT 'gold_indicador_municipio', count(*) FROM yearly WHERE grain = 'municipality'
UNION ALL SELECT 'gold_indicador_estado', count(*) FROM yearly WHERE grain = 'state'
UNION ALL SELECT 'gold_indicador_brasil', count(*) FROM yearly WHERE grain = 'nation'
