-- map_centroid: DuckDB statement of the job's result over the source tables.
SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude,
       CAST(CASE WHEN count(DISTINCT coalesce(partner, chr(0) || 'null')) = 1 THEN 5 ELSE 4 END AS INTEGER) AS zoom
FROM site_registry WHERE latitude IS NOT NULL AND longitude IS NOT NULL
