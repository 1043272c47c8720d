SELECT * EXCLUDE (grain, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia)
FROM yearly_with_changes
WHERE grain = 'school' AND id_escola IS NOT NULL
