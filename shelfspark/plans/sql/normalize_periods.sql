-- normalize_periods: DuckDB statement of the job's result over the source tables.
SELECT raw_period, CASE WHEN raw_period IS NULL THEN NULL WHEN regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(raw_period, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END AS period, count(*) AS n_rows FROM (
  SELECT period AS raw_period FROM enrollment UNION ALL SELECT period FROM library_usage
  UNION ALL SELECT period FROM reading_logs) GROUP BY raw_period
