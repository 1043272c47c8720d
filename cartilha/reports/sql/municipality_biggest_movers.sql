WITH means AS (
    SELECT co_municipio, no_municipio, nu_ano_avaliacao, avg(score) AS mean
    FROM gold_aluno
    WHERE co_municipio <> 0
    GROUP BY ALL
),
moves AS (
    SELECT
        later.co_municipio,
        later.no_municipio,
        earlier.nu_ano_avaliacao AS previous_year,
        earlier.mean AS previous_mean,
        later.mean AS current_mean,
        if(later.mean > earlier.mean, 'up', 'down') AS direction
    FROM means AS later
    ASOF JOIN means AS earlier
        ON later.co_municipio = earlier.co_municipio
        AND later.nu_ano_avaliacao > earlier.nu_ano_avaliacao
    WHERE later.nu_ano_avaliacao = (SELECT max(nu_ano_avaliacao) FROM assessed)
)
SELECT
    direction,
    (row_number() OVER (
        PARTITION BY direction ORDER BY abs(current_mean - previous_mean) DESC, co_municipio
    ))::int AS posicao,
    * EXCLUDE (direction)
FROM moves
WHERE current_mean <> previous_mean
QUALIFY posicao <= 10
