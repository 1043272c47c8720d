SELECT
    to_timestamp(floor(epoch_us(dt_evento) / 3600e6) * 3600) AS hour_start,
    co_uf,
    count(*) AS total_eventos,
    count(*) FILTER (is_assessed) AS scored,
    avg(score) FILTER (is_assessed) AS media_proficiencia_lp
FROM feed
GROUP BY ALL
