SELECT
    tp_dependencia_desc,
    count(*) AS total_alunos,
    round(avg(score)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp,
    round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
        AS percentual_alfabetizados,
    round((count(*) FILTER (flag = 0) / count(*) * 100)::text::decimal(38, 20), 2)::double
        AS percentual_nao_alfabetizados
FROM gold_aluno
GROUP BY ALL
