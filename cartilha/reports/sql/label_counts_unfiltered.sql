SELECT
    nu_ano_avaliacao, status_presenca_lp, status_alfabetizacao, tp_dependencia_desc,
    count(*) AS row_count
FROM labelled
WHERE id_evento IS NULL
GROUP BY ALL
