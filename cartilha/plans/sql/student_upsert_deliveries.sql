SELECT
    id_aluno, nu_ano_avaliacao, id_escola, co_uf, co_municipio, tp_dependencia,
    in_presenca_lp, vl_proficiencia_lp, in_alfabetizado, lote
FROM bronze_aluno
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_aluno, nu_ano_avaliacao
    ORDER BY
        lote DESC,
        vl_proficiencia_lp DESC NULLS LAST,
        in_presenca_lp DESC NULLS LAST,
        in_alfabetizado DESC NULLS LAST,
        id_escola DESC NULLS LAST,
        co_uf DESC NULLS LAST,
        co_municipio DESC NULLS LAST,
        tp_dependencia DESC NULLS LAST
)
