-- Over the pairs, a score is added once for each lower score and subtracted once for each higher.
WITH ranked AS (
    SELECT
        nu_ano_avaliacao,
        co_uf,
        score,
        rank() OVER (state ORDER BY score) - rank() OVER (state ORDER BY score DESC) AS net_wins
    FROM assessed
    WINDOW state AS (PARTITION BY nu_ano_avaliacao, co_uf)
)
SELECT
    nu_ano_avaliacao,
    co_uf,
    count(*) AS total_alunos,
    avg(score) AS media_proficiencia_lp,
    if(avg(score) > 0, sum(score * net_wins) / (count(*) * sum(score)), NULL) AS gini
FROM ranked
GROUP BY ALL
