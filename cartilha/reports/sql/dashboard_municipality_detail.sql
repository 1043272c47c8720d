SELECT
    nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia, total_alunos,
    media_proficiencia_lp, percentual_alfabetizados, dif_percentual_alfabetizados_pp_yoy
FROM yearly_with_changes
WHERE grain = 'municipality'
    AND co_municipio <> 0
    AND nu_ano_avaliacao = (SELECT max(nu_ano_avaliacao) FROM assessed)
