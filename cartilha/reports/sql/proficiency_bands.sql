WITH bands AS (
    SELECT
        nu_ano_avaliacao,
        co_uf,
        743 + 25 * floor((score - 743) / 25)::bigint AS band_start,
        count(*) AS total_alunos
    FROM assessed
    GROUP BY ALL
)
SELECT
    *,
    total_alunos / sum(total_alunos) OVER state * 100 AS band_percent,
    sum(total_alunos) OVER (state ORDER BY band_start) / sum(total_alunos) OVER state * 100
        AS cumulative_percent
FROM bands
WINDOW state AS (PARTITION BY nu_ano_avaliacao, co_uf)
