-- filter_sites: DuckDB statement of the job's result over the source tables.
SELECT location_key, location_name, partner, ecosystem_type FROM site_registry
WHERE partner = 'Heron' AND ecosystem_type IN ('Primary School', 'Public Library')
