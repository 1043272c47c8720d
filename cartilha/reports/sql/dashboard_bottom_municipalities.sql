WITH rates AS (
    SELECT
        co_municipio,
        no_municipio,
        count(*) AS total_alunos,
        round((sum(flag) / count(flag) * 100)::text::decimal(38, 20), 2)::double
            AS percentual_alfabetizados
    FROM gold_aluno
    WHERE co_municipio <> 0
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY percentual_alfabetizados ASC NULLS LAST, co_municipio))::int
        AS posicao,
    *
FROM rates
QUALIFY posicao <= 10
