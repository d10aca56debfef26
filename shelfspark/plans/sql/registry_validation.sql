-- registry_validation: DuckDB statement of the job's result over the source tables.
SELECT location_key, issues, issues = '' AS valid FROM (SELECT g.location_key, concat_ws('; ',
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'coordinates_missing' END,
  CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'coordinates_out_of_range' END,
  CASE WHEN latitude = 0 AND longitude = 0 THEN 'coordinates_zero' END,
  CASE WHEN g.ecosystem_type IS NULL OR g.ecosystem_type NOT IN (SELECT ecosystem_type FROM site_types) THEN 'type_unknown' END,
  CASE WHEN lfl_boxes IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(lfl_boxes, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(lfl_boxes, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(lfl_boxes, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'boxes_unreadable' END) AS issues
FROM site_registry g)
