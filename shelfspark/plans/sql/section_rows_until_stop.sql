-- section_rows_until_stop: DuckDB statement of the job's result over the source tables.
WITH g AS (SELECT * FROM sheet_grid WHERE sheet = 'Enrollment Counts'),
d AS (SELECT g.workbook, s.s AS section_start, g.row_idx, nullif(regexp_replace(g.cells[1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS label
      FROM g JOIN (VALUES (0), (12)) s(s) ON g.row_idx >= s.s + 3),
stops AS (SELECT workbook, section_start, min(row_idx) AS stop_row FROM d WHERE (label IS NOT NULL AND (lower(label) LIKE 'notes%' OR contains(label, 'Enrollment Size') OR contains(label, 'Usage Stats'))) GROUP BY ALL)
SELECT d.workbook, d.section_start, d.row_idx FROM d LEFT JOIN stops USING (workbook, section_start)
WHERE stops.stop_row IS NULL OR d.row_idx < stops.stop_row
