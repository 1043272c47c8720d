WITH used AS (
    SELECT 'municipio' AS nivel, co_municipio AS codigo FROM assessed
    UNION ALL SELECT 'estado', co_uf FROM assessed
),
names AS (
    SELECT 'municipio' AS nivel, co_municipio AS codigo, no_municipio AS name
    FROM municipality_names
    UNION ALL SELECT 'estado', co_uf, sg_uf FROM state_names
)
SELECT
    nivel,
    codigo,
    CASE WHEN codigo = 0 THEN 'no_code' WHEN names.codigo IS NULL THEN 'not_listed' ELSE 'no_name'
        END AS problem,
    count(*) AS total_alunos
FROM used
LEFT JOIN names USING (nivel, codigo)
WHERE name IS NULL
GROUP BY ALL
