-- site_reporting_completeness: DuckDB statement of the job's result over the source tables.
WITH facts AS (
  SELECT 'enrollment' AS t, location, period AS raw_period FROM enrollment WHERE enrollment_count IS NOT NULL
  UNION ALL
  SELECT 'library_usage', location, period FROM library_usage
  WHERE regexp_replace(circulation, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
     OR regexp_replace(program_attendance, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
     OR regexp_replace(visitation, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
  UNION ALL
  SELECT 'reading_logs', location, period FROM reading_logs
  WHERE regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
),
normed AS (
  SELECT t, location, CASE WHEN raw_period IS NULL THEN NULL WHEN regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END AS period FROM facts
),
parsed AS (
  SELECT t, location, period,
    TRY_CAST(regexp_extract(period, '^([0-9]{4})-([0-9]{2})$', 1) AS INTEGER) AS y,
    TRY_CAST(regexp_extract(period, '^([0-9]{4})-([0-9]{2})$', 2) AS INTEGER) AS m,
    lower(regexp_extract(period, '^(?i)(fall|spring|summer|winter) ?[0-9]{4}$', 1)) AS season,
    TRY_CAST(regexp_extract(period, '^(?i)(?:fall|spring|summer|winter) ?([0-9]{4})$', 1) AS INTEGER) AS sy
  FROM normed
),
started AS (
  SELECT t, location, CASE
      WHEN y IS NOT NULL AND m = (y + 1) % 100 THEN y
      WHEN y IS NOT NULL AND m BETWEEN 8 AND 12 THEN y
      WHEN y IS NOT NULL AND m BETWEEN 1 AND 7 THEN y - 1
      WHEN season = 'fall' THEN sy
      WHEN season IN ('spring', 'summer', 'winter') THEN sy - 1 END AS start
  FROM parsed
),
lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
per_site AS (
  SELECT l.location_key, CAST(s.start AS VARCHAR) || '-' || lpad(CAST((s.start + 1) % 100 AS VARCHAR), 2, '0') AS school_year,
    bool_or(t = 'enrollment') AS has_enrollment,
    bool_or(t = 'library_usage') AS has_library_usage,
    bool_or(t = 'reading_logs') AS has_reading_logs
  FROM started s JOIN lookup l USING (location)
  WHERE s.start IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.location_key, r.location_name, r.partner, p.school_year, has_enrollment, has_library_usage, has_reading_logs,
  CAST(has_enrollment AS INTEGER) + CAST(has_library_usage AS INTEGER) + CAST(has_reading_logs AS INTEGER) AS n_tables_reporting,
  CASE WHEN has_enrollment AND has_library_usage AND has_reading_logs THEN NULL ELSE
    concat_ws(', ', CASE WHEN NOT has_enrollment THEN 'enrollment' END, CASE WHEN NOT has_library_usage THEN 'library_usage' END,
              CASE WHEN NOT has_reading_logs THEN 'reading_logs' END) END AS missing_tables
FROM per_site p JOIN site_registry r USING (location_key)
