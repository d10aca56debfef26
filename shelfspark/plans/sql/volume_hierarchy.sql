-- volume_hierarchy: DuckDB statement of the job's result over the source tables.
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
s AS (SELECT g.partner, g.ecosystem_type, g.location_name, d.books_distributed
      FROM site_registry g JOIN dist d USING (location_key))
SELECT 1 AS level, partner, NULL AS ecosystem_type, NULL AS location_name, CAST(sum(books_distributed) AS BIGINT) AS books_distributed FROM s GROUP BY partner
UNION ALL SELECT 2, partner, ecosystem_type, NULL, CAST(sum(books_distributed) AS BIGINT) FROM s GROUP BY partner, ecosystem_type
UNION ALL SELECT 3, partner, ecosystem_type, location_name, CAST(sum(books_distributed) AS BIGINT) FROM s GROUP BY partner, ecosystem_type, location_name
