SELECT
    co_uf,
    sg_uf,
    count(*) AS total_alunos,
    round(avg(score)::text::decimal(38, 20), 2)::double AS media_proficiencia_lp
FROM gold_aluno
GROUP BY ALL
