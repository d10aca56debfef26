-- site_density_grid: DuckDB statement of the job's result over the source tables.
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
)
SELECT CAST(floor(g.latitude) AS INTEGER) AS cell_lat, CAST(floor(g.longitude) AS INTEGER) AS cell_lon, count(*) AS n_sites,
       count(DISTINCT g.partner) AS n_partners, CAST(sum(coalesce(d.books_distributed, 0)) AS BIGINT) AS books_distributed
FROM site_registry g LEFT JOIN dist d USING (location_key)
WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL GROUP BY ALL
