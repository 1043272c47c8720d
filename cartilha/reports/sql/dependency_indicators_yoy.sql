SELECT * EXCLUDE (grain, sg_uf, co_municipio, no_municipio, id_escola)
FROM yearly_with_changes
WHERE grain = 'network'
