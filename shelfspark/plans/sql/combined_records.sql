-- combined_records: DuckDB statement of the job's result over the source tables.
SELECT *, 'reading_assessment' AS record_type FROM reading_assessments
UNION ALL BY NAME
SELECT *, 'reading_score' AS record_type FROM reading_scores
UNION ALL BY NAME
SELECT *, 'library_usage' AS record_type FROM library_usage
UNION ALL BY NAME
SELECT *, 'enrollment' AS record_type FROM enrollment
UNION ALL BY NAME
SELECT *, 'reading_log' AS record_type FROM reading_logs
UNION ALL BY NAME
SELECT *, 'dissemination' AS record_type FROM dissemination
