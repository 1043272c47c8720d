WITH pauses AS (
    SELECT
        *,
        epoch_us(dt_evento) - lag(epoch_us(dt_evento)) OVER town > 30 * 60e6 AS follows_pause
    FROM feed
    WINDOW town AS (PARTITION BY co_municipio ORDER BY dt_evento)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER town AS session_number
    FROM pauses
    WINDOW town AS (PARTITION BY co_municipio ORDER BY dt_evento)
)
SELECT
    co_municipio,
    min(dt_evento) AS session_start,
    max(dt_evento) AS session_end,
    count(*) AS total_eventos,
    count(*) FILTER (is_assessed) AS scored
FROM numbered
GROUP BY co_municipio, session_number
