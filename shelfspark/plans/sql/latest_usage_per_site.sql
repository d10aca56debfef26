-- latest_usage_per_site: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
use AS (
  SELECT location_key, np AS circulation_period, circulation AS circulation_raw, program_attendance,
         visitation AS visitation_raw, (CASE WHEN regexp_full_match(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) AS circulation_numeric,
         (CASE WHEN regexp_full_match(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) AS visitation_numeric FROM (
    SELECT l.location_key, u.circulation, u.program_attendance, u.visitation, np,
           row_number() OVER (PARTITION BY l.location_key
             ORDER BY (np IS NULL) DESC, np DESC, u.received_at DESC, u.workbook DESC,
                      u.circulation DESC NULLS LAST, u.program_attendance DESC NULLS LAST,
                      u.visitation DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN period IS NULL THEN NULL WHEN regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END AS np FROM library_usage) u JOIN lookup l USING (location)
  ) WHERE rn = 1
)
SELECT * FROM use
