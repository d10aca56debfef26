-- unmatched_locations: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
)
SELECT d.location, count(*) AS n_rows, CAST(sum(coalesce(d.books_distributed, 0)) AS BIGINT) AS books_distributed
FROM dissemination d LEFT JOIN lookup l ON d.location = l.location
WHERE d.location IS DISTINCT FROM 'TOTAL' AND l.location_key IS NULL
GROUP BY d.location
