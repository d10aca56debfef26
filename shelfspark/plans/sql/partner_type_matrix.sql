-- partner_type_matrix: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
dist AS (
  SELECT l.location_key,
         CAST(sum(coalesce(d.books_distributed, 0)) AS BIGINT) AS books_distributed,
         CASE WHEN count(d.category) > 0
              THEN array_to_string(list_sort(list_distinct(list(d.category) FILTER (WHERE d.category IS NOT NULL))), '; ')
         END AS dissemination_categories
  FROM dissemination d JOIN lookup l USING (location)
  WHERE d.location <> 'TOTAL'
  GROUP BY l.location_key
),
s AS (SELECT g.partner, g.ecosystem_type, d.books_distributed FROM site_registry g LEFT JOIN dist d USING (location_key)
      WHERE g.ecosystem_type IS NOT NULL)
SELECT p.partner, t.ecosystem_type,
       CAST(coalesce((SELECT sum(books_distributed) FROM s WHERE s.partner = p.partner AND s.ecosystem_type = t.ecosystem_type), 0) AS BIGINT) AS books_distributed
FROM (SELECT DISTINCT partner FROM s) p CROSS JOIN (SELECT DISTINCT ecosystem_type FROM s) t
