-- table_row_counts: DuckDB statement of the job's result over the source tables.
SELECT 'reading_assessments' AS table_name, CAST(NULL AS VARCHAR) AS partner, count(*) AS n_rows FROM reading_assessments
UNION ALL
SELECT 'reading_scores' AS table_name, CAST(NULL AS VARCHAR) AS partner, count(*) AS n_rows FROM reading_scores
UNION ALL
SELECT 'library_usage' AS table_name, CAST(NULL AS VARCHAR) AS partner, count(*) AS n_rows FROM library_usage
UNION ALL
SELECT 'enrollment' AS table_name, CAST(NULL AS VARCHAR) AS partner, count(*) AS n_rows FROM enrollment
UNION ALL
SELECT 'reading_logs' AS table_name, CAST(NULL AS VARCHAR) AS partner, count(*) AS n_rows FROM reading_logs
UNION ALL
SELECT 'dissemination' AS table_name, CAST(NULL AS VARCHAR) AS partner, count(*) AS n_rows FROM dissemination
UNION ALL
SELECT 'reading_assessments', partner, count(*) FROM reading_assessments WHERE partner IS NOT NULL GROUP BY partner
