-- book_shipment_allocation: DuckDB statement of the job's result over the source tables.
WITH children AS (WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
enr AS (
  SELECT location_key, np AS enrollment_period, enrollment_count AS children_served FROM (
    SELECT l.location_key, e.enrollment_count, np,
           row_number() OVER (PARTITION BY l.location_key
             ORDER BY (np IS NULL) DESC, np DESC, e.received_at DESC, e.workbook DESC,
                      e.enrollment_count DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN period IS NULL THEN NULL WHEN regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END AS np FROM enrollment) e JOIN lookup l USING (location)
  ) WHERE rn = 1
)
SELECT * FROM enr),
books AS (WITH lookup AS (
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
SELECT * FROM dist),
sites AS (
  SELECT location_key, partner, children_served, coalesce(books_distributed, 0) AS books_distributed
  FROM site_registry JOIN children USING (location_key) LEFT JOIN books USING (location_key) WHERE children_served > 0
),
-- The common level is that of the longest start of the sites, by books per child, that lies below it.
starts AS (
  SELECT 1000000 + sum(books_distributed::HUGEINT) OVER w AS p, sum(children_served::HUGEINT) OVER w AS q, children_served AS c, books_distributed AS b,
         row_number() OVER w AS n
  FROM sites WINDOW w AS (ORDER BY books_distributed / children_served, location_key ROWS UNBOUNDED PRECEDING)
),
level AS (SELECT p, q FROM starts WHERE p * c > q * b ORDER BY n DESC LIMIT 1),
amounts AS (SELECT sites.*, greatest(p * children_served - q * books_distributed, 0) AS amount, q FROM sites, level),
shares AS (
  SELECT *, amount // q AS whole, row_number() OVER (ORDER BY amount % q DESC, location_key) AS place, sum(amount // q) OVER () AS given FROM amounts
)
SELECT location_key, partner, children_served, books_distributed, CAST(whole + CASE WHEN place <= 1000000 - given THEN 1 ELSE 0 END AS BIGINT) AS allocated_books
FROM shares
