SELECT entidade, column_name, row_count - filled AS null_count, row_count
FROM (
    (UNPIVOT (SELECT 'aluno' AS entidade, count(*) AS row_count, count(COLUMNS(*))
        FROM silver_aluno)
    ON COLUMNS(* EXCLUDE (entidade, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    (UNPIVOT (SELECT 'municipio' AS entidade, count(*) AS row_count, count(COLUMNS(*))
        FROM silver_municipio)
    ON COLUMNS(* EXCLUDE (entidade, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    (UNPIVOT (SELECT 'estado' AS entidade, count(*) AS row_count, count(COLUMNS(*))
        FROM silver_estado)
    ON COLUMNS(* EXCLUDE (entidade, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    (UNPIVOT (SELECT 'item' AS entidade, count(*) AS row_count, count(COLUMNS(*))
        FROM silver_item)
    ON COLUMNS(* EXCLUDE (entidade, row_count)) INTO NAME column_name VALUE filled)
)
