-- distinct_site_types: DuckDB statement of the job's result over the source tables.
SELECT ecosystem_type, CAST(row_number() OVER (ORDER BY ecosystem_type) AS INTEGER) AS position
FROM (SELECT DISTINCT ecosystem_type FROM site_registry WHERE ecosystem_type IS NOT NULL)
