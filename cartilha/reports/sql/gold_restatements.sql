SELECT
    nu_ano_avaliacao,
    co_uf,
    25 AS lote,
    count(*) FILTER (lote = 24) AS total_alunos_before,
    round((avg(score) FILTER (lote = 24))::text::decimal(38, 20), 2)::double
        AS media_proficiencia_lp_before,
    round((sum(flag) FILTER (lote = 24) / count(flag) FILTER (lote = 24) * 100)
        ::text::decimal(38, 20), 2)::double AS percentual_alfabetizados_before,
    count(*) AS total_alunos,
    round(avg(score)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp,
    round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
        AS percentual_alfabetizados
FROM assessed
GROUP BY nu_ano_avaliacao, co_uf
HAVING count(DISTINCT lote) = 2
