SELECT
    co_municipio, tp_dependencia, id_evento, dt_evento,
    nu_ano_avaliacao, in_presenca_lp, vl_proficiencia_lp
FROM feed
QUALIFY 1 = row_number() OVER (
    PARTITION BY co_municipio, tp_dependencia ORDER BY dt_evento DESC, id_evento
)
