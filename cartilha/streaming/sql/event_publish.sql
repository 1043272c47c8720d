SELECT
    uuid()::text AS id_evento,
    now() AS dt_evento,
    'nova_medicao_desempenho' AS tipo_evento,
    nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia,
    in_presenca_lp, vl_proficiencia_lp,
    coalesce(score >= 743, false)::int AS in_alfabetizado,
    1.0::double AS vl_peso_aluno_lp
FROM labelled
WHERE lote = 25 AND in_presenca_lp = 1
