SELECT
    nu_ano_avaliacao,
    co_municipio,
    count(*) AS total_alunos,
    coalesce(sum(weight), 0) AS weight_sum,
    sum(weight * score) / sum(weight) AS weighted_mean,
    sum(weight * flag) / sum(weight) FILTER (flag IS NOT NULL) * 100 AS weighted_percent
FROM (SELECT *, if(vl_peso_aluno_lp > 0, vl_peso_aluno_lp, NULL) AS weight FROM assessed)
GROUP BY ALL
