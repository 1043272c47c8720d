SELECT
    id_evento,
    dt_evento,
    vl_proficiencia_lp,
    earned AS in_alfabetizado,
    flag AS sent_flag,
    flag IS DISTINCT FROM earned AS flag_changed
FROM (SELECT *, coalesce(score >= 743, false)::int AS earned FROM feed)
