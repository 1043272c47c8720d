WITH batch AS (
    SELECT
        nu_ano_avaliacao, co_municipio, count(*) AS n, avg(score) AS mean,
        avg((score >= 743)::int) * 100 AS rate
    FROM assessed
    GROUP BY ALL
),
stream AS (
    SELECT
        nu_ano_avaliacao, co_municipio, count(*) AS n, avg(score) AS mean,
        avg((score >= 743)::int) * 100 AS rate
    FROM valid_events
    GROUP BY ALL
)
SELECT
    nu_ano_avaliacao,
    co_municipio,
    coalesce(batch.n, 0) AS total_alunos,
    coalesce(stream.n, 0) AS total_eventos,
    batch.mean AS batch_mean,
    stream.mean AS event_mean,
    batch.rate AS batch_percent,
    stream.rate AS event_percent
FROM batch
FULL JOIN stream USING (nu_ano_avaliacao, co_municipio)
