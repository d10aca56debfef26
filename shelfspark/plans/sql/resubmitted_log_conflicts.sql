-- resubmitted_log_conflicts: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
r AS (SELECT l.location_key, x.np AS period, (CASE WHEN regexp_full_match(regexp_replace(x.books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(x.books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(x.books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) AS v
      FROM (SELECT *, CASE WHEN period IS NULL THEN NULL WHEN regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END AS np FROM reading_logs) x JOIN lookup l USING (location)
      WHERE regexp_full_match(x.np, '[0-9]{4}-[0-9]{2}'))
SELECT location_key, period, count(*) AS n_rows, count(DISTINCT v) AS n_values, min(v) AS min_books, max(v) AS max_books
FROM r GROUP BY location_key, period HAVING count(DISTINCT v) >= 2
