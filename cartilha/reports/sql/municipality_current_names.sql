SELECT
    co_municipio,
    coalesce(min(name) FILTER (lote = 25), min(name) FILTER (lote = 24), 'Não Informado')
        AS no_municipio,
    max(lote) FILTER (name IS NOT NULL) AS lote,
    count(DISTINCT name) AS name_variants
FROM (SELECT co_municipio, lote, nullif(no_municipio, '') AS name FROM silver_municipio)
GROUP BY co_municipio
