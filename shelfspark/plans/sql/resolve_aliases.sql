-- resolve_aliases: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
)
SELECT d.category, d.partner, d.location, d.books_distributed, d.workbook, d.received_at, l.location_key
FROM dissemination d LEFT JOIN lookup l ON d.location = l.location
