-- tag_location_partner: DuckDB statement of the job's result over the source tables.
SELECT d.location, (SELECT p.partner FROM partner_codes p WHERE contains(d.location, p.partner)
                    ORDER BY p.position LIMIT 1) AS partner
FROM (SELECT DISTINCT location FROM dissemination WHERE location IS NOT NULL) d
