-- split_assessment_labels: DuckDB statement of the job's result over the source tables.
WITH a AS (SELECT g.workbook, g.sheet, g.row_idx, g.cells, c.partner AS sheet_partner
  FROM sheet_grid g JOIN sheet_catalog c ON g.sheet = c.sheet WHERE c.parsed_key = 'reading_assessments'),
l AS (SELECT DISTINCT cells[1] AS raw_label FROM a WHERE cells[1] IS NOT NULL),
p AS (SELECT raw_label, list_filter(list_transform(string_split(raw_label, chr(10)), lambda t: regexp_replace(t, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), lambda t: t <> '') AS parts FROM l)
SELECT raw_label, parts[1] AS entity,
       CASE WHEN len(parts) = 1 THEN parts[1] WHEN len(parts) = 2 THEN parts[2]
            ELSE array_to_string(parts[2:len(parts) - 1], chr(10)) END AS metric,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts)] END AS student_group
FROM p WHERE len(parts) >= 1
