-- workbook_catalog_counts: DuckDB statement of the job's result over the source tables.
WITH tagged AS (
  SELECT 'reading_assessments' AS parsed_key, partner FROM reading_assessments
  UNION ALL SELECT 'reading_scores', partner FROM reading_scores
  UNION ALL SELECT 'library_usage', partner FROM library_usage
  UNION ALL SELECT 'enrollment', partner FROM enrollment
  UNION ALL SELECT 'reading_logs', partner FROM reading_logs
  UNION ALL SELECT 'dissemination', partner FROM dissemination
)
SELECT c.sheet, c.category, c.partner, c.parsed_key, c.description,
       (SELECT count(*) FROM tagged t WHERE t.parsed_key = c.parsed_key AND (c.partner = 'All' OR t.partner = c.partner)) AS rows
FROM sheet_catalog c
