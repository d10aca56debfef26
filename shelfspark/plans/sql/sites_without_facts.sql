-- sites_without_facts: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
reached AS (
  SELECT l.location_key FROM (
    SELECT location FROM dissemination WHERE location <> 'TOTAL' UNION SELECT location FROM enrollment
    UNION SELECT location FROM library_usage UNION SELECT location FROM reading_logs) s JOIN lookup l USING (location)
)
SELECT location_key, location_name, partner FROM site_registry WHERE location_key NOT IN (SELECT location_key FROM reached)
