SELECT * EXCLUDE (grain, id_escola)
FROM yearly_with_changes
WHERE grain = 'municipality'
