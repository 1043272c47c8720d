SELECT
    nu_ano_avaliacao, co_uf, total_alunos, media_proficiencia_lp, percentual_alfabetizados,
    percentual_alfabetizados_ano_anterior, dif_percentual_alfabetizados_pp_yoy
FROM yearly_with_changes
WHERE grain = 'state'
