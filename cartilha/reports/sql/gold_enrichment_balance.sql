SELECT
    (SELECT count(*) FROM assessed) AS rows_before,
    count(*) AS rows_after,
    count(*) - count(no_municipio) AS unnamed_municipality,
    count(*) - count(sg_uf) AS unnamed_state
FROM assessed
LEFT JOIN municipality_names USING (co_municipio)
LEFT JOIN state_names USING (co_uf)
