SELECT
    id_aluno, id_escola, nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio,
    tp_dependencia, vl_proficiencia_lp, in_alfabetizado, in_presenca_lp,
    status_alfabetizacao, status_presenca_lp, tp_dependencia_desc
FROM gold_aluno
