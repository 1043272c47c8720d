SELECT
    id_aluno,
    nu_ano_avaliacao,
    count(*) AS row_count,
    count(DISTINCT lote) AS deliveries,
    count(DISTINCT score) AS distinct_scores,
    min(score) AS min_score,
    max(score) AS max_score
FROM assessed
GROUP BY ALL
HAVING count(*) > 1
