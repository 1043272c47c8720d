SELECT
    nu_ano_avaliacao,
    co_municipio,
    count(*) AS total_alunos,
    min(score) AS min_score,
    quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.5) AS p50,
    quantile_cont(score, 0.75) AS p75,
    max(score) AS max_score
FROM assessed
GROUP BY ALL
