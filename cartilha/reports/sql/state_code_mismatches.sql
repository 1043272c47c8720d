WITH states AS (
    SELECT co_municipio, list(co_uf) AS codes FROM silver_municipio WHERE co_uf <> 0 GROUP BY ALL
)
SELECT co_municipio, co_uf, list_min(codes) AS listed_co_uf, count(*) AS total_alunos
FROM assessed
JOIN states USING (co_municipio)
WHERE co_municipio <> 0 AND co_uf <> 0 AND NOT list_contains(codes, co_uf)
GROUP BY ALL
