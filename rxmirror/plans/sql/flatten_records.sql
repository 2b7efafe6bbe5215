WITH ${archive}
SELECT record_id, ${fields} FROM archive
