-- drop_subtotals: DuckDB statement of the job's result over the source tables.
SELECT * FROM dissemination WHERE location IS DISTINCT FROM 'TOTAL'
