SELECT
    nu_ano_avaliacao,
    nivel,
    codigo,
    count(*) AS total_alunos,
    avg(score) AS media_proficiencia_lp,
    avg(flag) * 100 AS percentual_alfabetizados,
    count(*) FILTER (flag = 0) / count(*) * 100 AS percentual_nao_alfabetizados
FROM (
    SELECT
        *,
        unnest(['brasil', 'estado', 'municipio', 'dependencia', 'escola']) AS nivel,
        unnest([0, co_uf, co_municipio, tp_dependencia, coalesce(id_escola, 0)]) AS codigo
    FROM assessed
)
GROUP BY ALL
