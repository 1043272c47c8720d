WITH kept AS (
    SELECT * FROM assessed WHERE flag IN (0, 1) AND co_uf <> 0 AND co_municipio <> 0
),
states AS (
    SELECT nu_ano_avaliacao, co_uf, count(*) AS n, sum(flag) AS literate FROM kept GROUP BY ALL
),
towns AS (
    SELECT nu_ano_avaliacao, co_uf, co_municipio, count(*) AS n, sum(flag) AS literate
    FROM kept
    GROUP BY ALL
)
SELECT
    co_uf,
    co_municipio,
    count(*) AS year_count,
    max(nu_ano_avaliacao) AS latest_year,
    arg_max(towns.literate / towns.n * 100, nu_ano_avaliacao) AS latest_percent,
    arg_max(states.literate / states.n * 100, nu_ano_avaliacao) AS state_percent,
    arg_max(towns.n - towns.literate, nu_ano_avaliacao)::bigint AS not_literate
FROM towns
JOIN states USING (nu_ano_avaliacao, co_uf)
GROUP BY ALL
HAVING count(*) >= 2 AND bool_and(towns.literate * states.n < states.literate * towns.n)
