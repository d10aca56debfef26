-- clean_grid_cells: DuckDB statement of the job's result over the source tables.
SELECT workbook, sheet, row_idx, CAST(col AS INTEGER) AS col, value FROM (
  SELECT workbook, sheet, row_idx, generate_subscripts(cells, 1) - 1 AS col, regexp_replace(unnest(cells), '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS value FROM sheet_grid)
WHERE value IS NOT NULL AND value <> ''
