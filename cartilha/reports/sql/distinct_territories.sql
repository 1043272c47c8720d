SELECT DISTINCT nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia
FROM gold_aluno
