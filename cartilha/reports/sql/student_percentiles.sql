SELECT
    id_aluno,
    nu_ano_avaliacao,
    co_municipio,
    vl_proficiencia_lp,
    rank() OVER (PARTITION BY nu_ano_avaliacao ORDER BY score DESC) AS national_rank,
    cume_dist() OVER (PARTITION BY nu_ano_avaliacao ORDER BY score) * 100 AS national_percentile,
    cume_dist() OVER (PARTITION BY nu_ano_avaliacao, co_municipio ORDER BY score) * 100
        AS municipal_percentile
FROM assessed
