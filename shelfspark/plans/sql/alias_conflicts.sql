-- alias_conflicts: DuckDB statement of the job's result over the source tables.
SELECT location, count(DISTINCT location_key) AS n_keys,
       array_to_string(list_sort(list_distinct(list(location_key))), '; ') AS keys, count(*) AS n_rows
FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) >= 2
