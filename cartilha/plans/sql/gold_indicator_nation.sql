SELECT * EXCLUDE (grain, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia, id_escola)
FROM yearly_with_changes
WHERE grain = 'nation'
