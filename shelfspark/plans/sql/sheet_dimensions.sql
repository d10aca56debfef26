-- sheet_dimensions: DuckDB statement of the job's result over the source tables.
SELECT workbook, sheet, count(*) AS n_rows, CAST(max(len(cells)) AS INTEGER) AS n_cols
FROM sheet_grid GROUP BY workbook, sheet
