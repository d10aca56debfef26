-- score_sheet_sections: DuckDB statement of the job's result over the source tables.
WITH r AS (SELECT workbook, row_idx, nullif(regexp_replace(cells[1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS label FROM sheet_grid WHERE sheet = 'Program Test Scores')
SELECT workbook, row_idx, last_value(CASE WHEN contains(label, 'Scores') OR contains(label, 'Test Results') THEN label END IGNORE NULLS)
       OVER (PARTITION BY workbook ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
FROM r
