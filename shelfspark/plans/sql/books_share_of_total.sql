-- books_share_of_total: DuckDB statement of the job's result over the source tables.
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
t AS (SELECT sum(d.books_distributed) AS total FROM site_registry g LEFT JOIN dist d USING (location_key))
SELECT g.location_key, d.books_distributed,
       CASE WHEN d.books_distributed IS NULL OR t.total = 0 THEN NULL
            ELSE (round_even((100.0 * d.books_distributed / t.total) * 10, 0) / 10) END AS pct_of_ecosystem_books
FROM site_registry g LEFT JOIN dist d USING (location_key) CROSS JOIN t
