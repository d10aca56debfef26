-- silent_site_alerts: DuckDB statement of the job's result over the source tables.
WITH lookup AS (
  SELECT location, min(location_key) AS location_key
  FROM site_aliases GROUP BY location HAVING count(DISTINCT location_key) = 1
),
rows_of_sites AS (SELECT DISTINCT location_key, received_at FROM reading_logs JOIN lookup USING (location)),
gaps AS (
  SELECT location_key, received_at AS last_received, received_at + INTERVAL 180 DAY AS alert_at,
         coalesce(lead(received_at) OVER (PARTITION BY location_key ORDER BY received_at), (SELECT max(received_at) FROM reading_logs)) AS until
  FROM rows_of_sites
)
SELECT location_key, last_received, alert_at, partner
FROM gaps LEFT JOIN site_registry USING (location_key) WHERE until > alert_at
