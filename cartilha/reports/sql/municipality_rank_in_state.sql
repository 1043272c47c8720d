WITH rates AS (
    SELECT
        nu_ano_avaliacao, co_uf, co_municipio, count(*) AS total_alunos,
        sum(flag) / count(*) * 100 AS rate
    FROM assessed
    WHERE flag IN (0, 1) AND co_uf <> 0 AND co_municipio <> 0
    GROUP BY ALL
)
SELECT
    * RENAME (rate AS percentual_alfabetizados),
    (rank() OVER (PARTITION BY nu_ano_avaliacao, co_uf ORDER BY rate DESC))::int AS state_rank,
    (rank() OVER (PARTITION BY nu_ano_avaliacao ORDER BY rate DESC))::int AS national_rank
FROM rates
