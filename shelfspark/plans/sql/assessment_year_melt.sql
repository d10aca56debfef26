-- assessment_year_melt: DuckDB statement of the job's result over the source tables.
WITH a AS (SELECT g.workbook, g.sheet, g.row_idx, g.cells, c.partner AS sheet_partner
  FROM sheet_grid g JOIN sheet_catalog c ON g.sheet = c.sheet WHERE c.parsed_key = 'reading_assessments'),
y AS (SELECT *, list_transform(range(1, len(cells) + 1), lambda i: CASE WHEN i >= 2 THEN CASE WHEN regexp_full_match(regexp_replace(cells[i], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(cells[i], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') WHEN regexp_full_match(replace(regexp_replace(cells[i], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), '[0-9]{4}-[0-9]{2,4}') THEN substr(replace(regexp_replace(cells[i], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), 1, 4) || '-' || right(replace(regexp_replace(cells[i], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' ', ''), 2) END END) AS years,
             nullif(regexp_replace(cells[1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS label FROM a),
h AS (SELECT *, len(list_filter(years, lambda v: v IS NOT NULL)) > 0 AS is_header FROM y),
w AS (SELECT *, sum(CASE WHEN is_header THEN 1 ELSE 0 END) OVER win AS headers,
             max(CASE WHEN is_header THEN row_idx END) OVER win AS header_row
      FROM h WINDOW win AS (PARTITION BY workbook, sheet ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT *, coalesce(NOT is_header AND label IS NOT NULL AND (contains(label, 'Report Card')
                 OR (contains(label, 'Reading Assessment') AND headers = 0)), false) AS sets_section FROM w),
t AS (SELECT *, last_value(CASE WHEN sets_section THEN label END IGNORE NULLS)
               OVER (PARTITION BY workbook, sheet ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section FROM s),
e AS (SELECT t.*, hr.years AS year_map, list_filter(list_transform(string_split(t.cells[1], chr(10)), lambda t: regexp_replace(t, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), lambda t: t <> '') AS parts
      FROM t JOIN t hr ON hr.workbook = t.workbook AND hr.sheet = t.sheet AND hr.row_idx = t.header_row
      WHERE NOT t.is_header AND t.label IS NOT NULL AND NOT t.sets_section AND t.headers > 0),
x AS (SELECT e.*, i - 1 AS col FROM e, unnest(range(2, len(e.cells) + 1)) u(i)
      WHERE e.year_map[i] IS NOT NULL AND e.cells[i] IS NOT NULL)
SELECT workbook, sheet AS source_sheet, row_idx, CAST(col AS INTEGER) AS col, sheet_partner AS partner, section,
       parts[1] AS entity,
       CASE WHEN len(parts) = 1 THEN parts[1] WHEN len(parts) = 2 THEN parts[2]
            ELSE array_to_string(parts[2:len(parts) - 1], chr(10)) END AS metric,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts)] END AS student_group,
       year_map[col + 1] AS school_year, cells[col + 1] AS value,
       CASE WHEN col = 1 THEN nullif(regexp_replace(cells[len(cells)], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') END AS notes
FROM x
