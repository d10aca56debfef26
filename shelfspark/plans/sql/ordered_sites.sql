-- ordered_sites: DuckDB statement of the job's result over the source tables.
SELECT row_number() OVER (ORDER BY partner ASC NULLS LAST, ecosystem_type ASC NULLS LAST,
         location_name ASC NULLS LAST, location_key) AS position,
       location_key, partner, ecosystem_type, location_name FROM site_registry
