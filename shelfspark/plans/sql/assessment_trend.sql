-- assessment_trend: DuckDB statement of the job's result over the source tables.
WITH y AS (
  SELECT partner, entity, metric, student_group, school_year, avg((CASE WHEN regexp_full_match(regexp_replace(value, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(value, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(value, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END)) AS value
  FROM reading_assessments GROUP BY ALL)
SELECT *, lag(school_year) OVER w AS prev_year, value - lag(value) OVER w AS change
FROM y WINDOW w AS (PARTITION BY partner, entity, metric, student_group ORDER BY school_year)
