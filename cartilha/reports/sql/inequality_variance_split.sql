WITH means AS (
    SELECT
        nu_ano_avaliacao,
        score,
        avg(score) OVER (PARTITION BY nu_ano_avaliacao) AS nation,
        avg(score) OVER (PARTITION BY nu_ano_avaliacao, co_uf) AS state,
        avg(score) OVER (PARTITION BY nu_ano_avaliacao, co_uf, co_municipio) AS town,
        avg(score) OVER (PARTITION BY nu_ano_avaliacao, co_uf, co_municipio, coalesce(id_escola, 0))
            AS school
    FROM assessed
)
SELECT
    nu_ano_avaliacao,
    count(*) AS total_alunos,
    avg((score - nation) ** 2) AS total_variance,
    avg((state - nation) ** 2) AS between_states,
    avg((town - state) ** 2) AS between_municipalities,
    avg((school - town) ** 2) AS between_schools,
    avg((score - school) ** 2) AS within_schools
FROM means
GROUP BY ALL
