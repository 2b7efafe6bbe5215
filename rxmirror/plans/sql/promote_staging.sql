WITH ${promoted}
SELECT * FROM promoted
