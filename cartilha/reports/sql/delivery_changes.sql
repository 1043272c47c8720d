WITH records AS (
    SELECT
        id_aluno,
        nu_ano_avaliacao,
        lote,
        count(*) AS row_count,
        list_sort(list(DISTINCT [in_presenca_lp, vl_proficiencia_lp, in_alfabetizado]))::text
            AS results
    FROM bronze_aluno
    GROUP BY ALL
)
SELECT
    id_aluno,
    nu_ano_avaliacao,
    CASE
        WHEN earlier.row_count IS NULL THEN 'late'
        WHEN earlier.results = later.results THEN 'resent'
        ELSE 'changed'
    END AS status,
    coalesce(earlier.row_count, 0) AS rows_24,
    later.row_count AS rows_25
FROM (SELECT * FROM records WHERE lote = 25) AS later
LEFT JOIN (SELECT * FROM records WHERE lote = 24) AS earlier USING (id_aluno, nu_ano_avaliacao)
WHERE nu_ano_avaliacao IN (SELECT nu_ano_avaliacao FROM df_aluno_24)
