-- repeated_fact_rows: DuckDB statement of the job's result over the source tables.
SELECT 'dissemination' AS table_name, (SELECT count(*) FROM dissemination) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM dissemination)) AS n_distinct, (SELECT count(*) FROM dissemination) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dissemination)) AS n_repeated
UNION ALL
SELECT 'enrollment' AS table_name, (SELECT count(*) FROM enrollment) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollment)) AS n_distinct, (SELECT count(*) FROM enrollment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollment)) AS n_repeated
UNION ALL
SELECT 'library_usage' AS table_name, (SELECT count(*) FROM library_usage) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM library_usage)) AS n_distinct, (SELECT count(*) FROM library_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM library_usage)) AS n_repeated
UNION ALL
SELECT 'reading_logs' AS table_name, (SELECT count(*) FROM reading_logs) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_logs)) AS n_distinct, (SELECT count(*) FROM reading_logs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_logs)) AS n_repeated
UNION ALL
SELECT 'reading_scores' AS table_name, (SELECT count(*) FROM reading_scores) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_scores)) AS n_distinct, (SELECT count(*) FROM reading_scores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_scores)) AS n_repeated
UNION ALL
SELECT 'reading_assessments' AS table_name, (SELECT count(*) FROM reading_assessments) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_assessments)) AS n_distinct, (SELECT count(*) FROM reading_assessments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_assessments)) AS n_repeated
UNION ALL
SELECT 'site_aliases' AS table_name, (SELECT count(*) FROM site_aliases) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM site_aliases)) AS n_distinct, (SELECT count(*) FROM site_aliases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_aliases)) AS n_repeated
