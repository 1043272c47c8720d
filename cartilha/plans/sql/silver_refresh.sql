SELECT 'aluno' AS entidade, 'stage' AS measure, 'bronze' AS subject, count(*) AS row_count
FROM bronze_aluno
UNION ALL SELECT 'aluno', 'stage', 'deduplicated', count(*) FROM listed
UNION ALL SELECT 'aluno', 'stage', 'present', count(*) FROM listed WHERE in_presenca_lp = 1
UNION ALL SELECT 'aluno', 'stage', 'scored', count(*) FROM silver_aluno
UNION ALL SELECT 'municipio', 'stage', 'bronze', count(*) FROM bronze_municipio
UNION ALL SELECT 'municipio', 'stage', 'deduplicated', count(*) FROM silver_municipio
UNION ALL SELECT 'estado', 'stage', 'bronze', count(*) FROM bronze_estado
UNION ALL SELECT 'estado', 'stage', 'deduplicated', count(*) FROM silver_estado
UNION ALL SELECT 'item', 'stage', 'bronze', count(*) FROM bronze_item
UNION ALL SELECT 'item', 'stage', 'deduplicated', count(*) FROM silver_item
UNION ALL SELECT 'aluno', 'nulls', name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM silver_aluno) ON COLUMNS(*))
UNION ALL SELECT 'municipio', 'nulls', name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM silver_municipio) ON COLUMNS(*))
UNION ALL SELECT 'estado', 'nulls', name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM silver_estado) ON COLUMNS(*))
UNION ALL SELECT 'item', 'nulls', name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM silver_item) ON COLUMNS(*))
