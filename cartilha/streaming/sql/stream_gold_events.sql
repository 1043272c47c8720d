SELECT
    id_evento, dt_evento, nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio,
    tp_dependencia, vl_proficiencia_lp,
    status_alfabetizacao, status_presenca_lp, tp_dependencia_desc
FROM labelled
WHERE id_evento IS NOT NULL
