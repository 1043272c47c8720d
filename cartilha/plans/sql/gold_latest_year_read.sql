SELECT
    coalesce(id_escola, 0) AS id_escola,
    nu_ano_avaliacao,
    count(*) AS total_alunos,
    round(avg(score)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp,
    round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
        AS percentual_alfabetizados
FROM assessed
WHERE nu_ano_avaliacao = (SELECT max(nu_ano_avaliacao) FROM assessed)
GROUP BY ALL
