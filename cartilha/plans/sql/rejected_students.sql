SELECT
    id_aluno, nu_ano_avaliacao, id_escola, co_municipio, in_presenca_lp, vl_proficiencia_lp, lote,
    CASE
        WHEN row_number() OVER (PARTITION BY whole_row) > 1 THEN 'duplicate'
        WHEN in_presenca_lp IS DISTINCT FROM 1 THEN 'not_present'
        WHEN vl_proficiencia_lp IS NULL THEN 'no_score'
    END AS reason
FROM bronze_aluno AS whole_row
QUALIFY reason IS NOT NULL
