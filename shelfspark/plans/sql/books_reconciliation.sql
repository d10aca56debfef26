-- books_reconciliation: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
)
SELECT CAST(coalesce(sum(coalesce(books_distributed, 0)) FILTER (WHERE location IS DISTINCT FROM 'TOTAL'), 0) AS BIGINT) AS total_books,
       CAST(coalesce(sum(coalesce(books_distributed, 0)) FILTER (WHERE location IS DISTINCT FROM 'TOTAL' AND location_key IS NOT NULL), 0) AS BIGINT) AS matched_books,
       CAST(coalesce(sum(coalesce(books_distributed, 0)) FILTER (WHERE location IS DISTINCT FROM 'TOTAL' AND location_key IS NULL), 0) AS BIGINT) AS unmatched_books,
       CAST(coalesce(sum(coalesce(books_distributed, 0)) FILTER (WHERE location = 'TOTAL'), 0) AS BIGINT) AS subtotal_books
FROM dissemination d LEFT JOIN lookup l USING (location)
