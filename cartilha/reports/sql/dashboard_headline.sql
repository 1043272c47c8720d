SELECT
    count(*) AS total_alunos,
    round(avg(score)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp,
    round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
        AS percentual_alfabetizados,
    count(DISTINCT nullif(co_municipio, 0)) AS total_municipios
FROM assessed
