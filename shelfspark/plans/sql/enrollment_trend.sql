-- enrollment_trend: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
y AS (
  SELECT location_key, np AS period, enrollment_count AS children_served FROM (
    SELECT l.location_key, e.np, e.enrollment_count,
           row_number() OVER (PARTITION BY l.location_key, e.np ORDER BY e.received_at DESC, e.workbook DESC,
                              e.enrollment_count DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN period IS NULL THEN NULL WHEN regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END AS np FROM enrollment) e JOIN lookup l USING (location)
    WHERE regexp_full_match(e.np, '[0-9]{4}-[0-9]{2}')
      AND TRY_CAST(right(e.np, 2) AS INTEGER) = (TRY_CAST(left(e.np, 4) AS INTEGER) + 1) % 100) WHERE rn = 1
)
SELECT location_key, period, children_served,
       lag(period) OVER (PARTITION BY location_key ORDER BY period) AS prev_period,
       children_served - lag(children_served) OVER (PARTITION BY location_key ORDER BY period) AS change
FROM y
