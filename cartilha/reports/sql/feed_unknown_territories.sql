SELECT
    nu_ano_avaliacao, co_uf, co_municipio, tp_dependencia,
    count(*) AS total_eventos,
    min(dt_evento) AS first_event,
    max(dt_evento) AS last_event
FROM feed
ANTI JOIN assessed USING (nu_ano_avaliacao, co_uf, co_municipio, tp_dependencia)
GROUP BY ALL
