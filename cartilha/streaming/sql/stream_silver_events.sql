SELECT DISTINCT * REPLACE (
    trim(tipo_evento, ' ') AS tipo_evento,
    trim(sg_uf, ' ') AS sg_uf,
    trim(no_municipio, ' ') AS no_municipio
)
FROM eventos_streaming_origem
WHERE in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL
