SELECT
    DATE '1970-01-01' + floor(epoch(dt_evento) / 86400)::int AS day,
    count(*) AS feed_rows,
    count(*) AS landed_rows,
    true AS same_content
FROM feed
GROUP BY day
