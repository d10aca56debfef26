-- coerce_log_numbers: DuckDB statement of the job's result over the source tables.
SELECT location, period, workbook, received_at, books_read, (CASE WHEN regexp_full_match(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(books_read, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) AS books_read_num,
       met_minimum, (CASE WHEN regexp_full_match(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(met_minimum, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) AS met_minimum_num FROM reading_logs
