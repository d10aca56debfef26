-- numeric_parse_audit: DuckDB statement of the job's result over the source tables.
SELECT 'library_usage' AS table_name, 'circulation' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE circulation IS NULL) AS n_null,
       count(*) FILTER (WHERE circulation IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) IS NOT NULL) AS n_parsed,
       count(*) FILTER (WHERE circulation IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) IS NULL) AS n_failed FROM library_usage
UNION ALL SELECT 'library_usage', 'visitation', count(*), count(*) FILTER (WHERE visitation IS NULL),
       count(*) FILTER (WHERE visitation IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) IS NOT NULL),
       count(*) FILTER (WHERE visitation IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) IS NULL) FROM library_usage
UNION ALL SELECT 'reading_logs', 'books_read', count(*), count(*) FILTER (WHERE books_read IS NULL),
       count(*) FILTER (WHERE books_read IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL),
       count(*) FILTER (WHERE books_read IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) IS NULL) FROM reading_logs
UNION ALL SELECT 'reading_logs', 'met_minimum', count(*), count(*) FILTER (WHERE met_minimum IS NULL),
       count(*) FILTER (WHERE met_minimum IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL),
       count(*) FILTER (WHERE met_minimum IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) IS NULL) FROM reading_logs
