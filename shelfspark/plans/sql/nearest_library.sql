-- nearest_library: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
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
),
kinds AS (
  SELECT location_key, latitude, longitude,
         coalesce(lower(regexp_replace(ecosystem_type, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))
                  IN ('public library', 'community library'), false) AS is_library,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS placed
  FROM site_registry
),
distances AS (
  SELECT s.location_key, l.location_key AS library_key,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(l.latitude) - radians(s.latitude)) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(l.latitude)) * pow(sin((radians(l.longitude) - radians(s.longitude)) / 2), 2)))) AS distance_km
  FROM kinds s JOIN kinds l ON l.is_library AND l.placed AND s.placed AND NOT s.is_library
),
nearest AS (
  SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY distance_km, library_key) = 1
)
SELECT s.location_key, n.library_key, n.distance_km, e.children_served
FROM kinds s LEFT JOIN nearest n USING (location_key) LEFT JOIN enr e USING (location_key)
WHERE NOT s.is_library
