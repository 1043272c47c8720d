WITH states AS (
    SELECT
        nu_ano_avaliacao AS year,
        co_uf,
        count(*) / sum(count(*)) OVER (PARTITION BY nu_ano_avaliacao) AS share,
        avg(flag) * 100 AS rate
    FROM assessed
    WHERE flag IN (0, 1)
    GROUP BY nu_ano_avaliacao, co_uf
),
steps AS (
    SELECT year AS later, lag(year) OVER (ORDER BY year) AS earlier
    FROM (SELECT DISTINCT year FROM states)
    QUALIFY earlier IS NOT NULL
),
pairs AS (
    SELECT
        later,
        earlier,
        co_uf,
        coalesce(max(share) FILTER (year = earlier), 0) AS w0,
        coalesce(max(share) FILTER (year = later), 0) AS w1,
        arg_min(rate, year) AS r0,
        arg_max(rate, year) AS r1
    FROM steps
    JOIN states ON year IN (earlier, later)
    GROUP BY ALL
)
SELECT
    later AS nu_ano_avaliacao,
    co_uf,
    earlier AS previous_year,
    (r1 - r0) * (w0 + w1) / 2 AS rate_effect,
    (w1 - w0) * (r0 + r1) / 2 AS mix_effect
FROM pairs
