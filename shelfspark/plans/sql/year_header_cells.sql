-- year_header_cells: DuckDB statement of the job's result over the source tables.
WITH a AS (SELECT g.workbook, g.sheet, g.row_idx, g.cells, c.partner AS sheet_partner
  FROM sheet_grid g JOIN sheet_catalog c ON g.sheet = c.sheet WHERE c.parsed_key = 'reading_assessments'),
x AS (SELECT workbook, sheet, row_idx, i - 1 AS col, cells[i] AS raw FROM a, unnest(range(2, len(cells) + 1)) u(i))
SELECT workbook, sheet, row_idx, CAST(col AS INTEGER) AS col, CASE WHEN regexp_full_match(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') WHEN regexp_full_match(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), '[0-9]{4}-[0-9]{2,4}') THEN substr(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), 1, 4) || '-' || right(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), 2) END AS school_year FROM x
WHERE (CASE WHEN regexp_full_match(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') WHEN regexp_full_match(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), '[0-9]{4}-[0-9]{2,4}') THEN substr(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), 1, 4) || '-' || right(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), 2) END) IS NOT NULL
