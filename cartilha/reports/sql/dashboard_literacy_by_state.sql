SELECT
    co_uf,
    sg_uf,
    count(*) AS total_alunos,
    round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
        AS percentual_alfabetizados
FROM gold_aluno
GROUP BY ALL
