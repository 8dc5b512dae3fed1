-- The ten ids with the most rows and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY readings DESC, id) AS INTEGER) AS rank, id, readings,
       readings / (SELECT count(*) FROM sensor_readings)::DOUBLE AS share
FROM (SELECT id, count(*) AS readings FROM sensor_readings GROUP BY id)
ORDER BY readings DESC, id LIMIT 10
