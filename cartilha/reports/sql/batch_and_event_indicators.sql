SELECT
    nu_ano_avaliacao,
    co_uf,
    count(*) AS total_alunos,
    avg(score) AS media_proficiencia_lp,
    avg(flag) * 100 AS percentual_alfabetizados,
    count(*) FILTER (is_event) AS total_eventos
FROM (
    SELECT nu_ano_avaliacao, co_uf, score, flag, false AS is_event FROM assessed
    UNION ALL
    SELECT nu_ano_avaliacao, co_uf, score, (score >= 743)::int, true FROM valid_events
)
GROUP BY ALL
