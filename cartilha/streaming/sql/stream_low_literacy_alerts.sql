SELECT
    to_timestamp((floor(epoch_us(dt_evento) / 86400e6) - days_back) * 86400) AS window_start,
    co_municipio,
    count(*) AS total_eventos,
    avg((score >= 743)::int) * 100 AS literate_percent
FROM (SELECT *, unnest(range(7)) AS days_back FROM valid_events WHERE co_municipio <> 0)
GROUP BY ALL
HAVING count(*) >= 30 AND 100 * count(*) FILTER (score >= 743) < 40 * count(*)
