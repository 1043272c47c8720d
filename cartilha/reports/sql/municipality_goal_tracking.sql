WITH rates AS (
    SELECT
        nu_ano_avaliacao,
        co_municipio,
        count(*) AS total_alunos,
        sum(flag) / count(*) * 100 AS percentual_alfabetizados
    FROM assessed
    WHERE flag IN (0, 1) AND co_municipio <> 0
    GROUP BY ALL
),
starts AS (
    SELECT
        co_municipio,
        min(nu_ano_avaliacao) AS first_year,
        arg_min(percentual_alfabetizados, nu_ano_avaliacao) AS first_percent
    FROM rates
    GROUP BY co_municipio
)
SELECT
    nu_ano_avaliacao, co_municipio, first_year, first_percent,
    total_alunos, percentual_alfabetizados,
    CASE
        WHEN first_percent >= 80 THEN first_percent
        WHEN nu_ano_avaliacao >= 2030 THEN 80
        ELSE first_percent
            + (80 - first_percent) * (nu_ano_avaliacao - first_year) / (2030 - first_year)
    END AS target_percent,
    percentual_alfabetizados - target_percent AS gap
FROM rates
JOIN starts USING (co_municipio)
WHERE nu_ano_avaliacao > first_year
