-- enrollment_block_unpivot: DuckDB statement of the job's result over the source tables.
WITH g AS (SELECT * FROM sheet_grid WHERE sheet = 'Enrollment Counts'),
secs AS (SELECT * FROM (VALUES (0, 'Early Learning'), (12, 'School')) t(s, category)),
names AS (
  SELECT workbook, s, b AS block_col, location, (SELECT p.partner FROM partner_codes p WHERE contains(location, p.partner) ORDER BY p.position LIMIT 1) AS partner FROM (
    SELECT g.workbook, secs.s, b, nullif(regexp_replace(g.cells[b + 1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS location
    FROM g JOIN secs ON g.row_idx = secs.s + 1, unnest(range(1, len(g.cells), 2)) u(b))
  WHERE location IS NOT NULL
),
d AS (
  SELECT g.workbook, secs.s, secs.category, g.row_idx, g.cells, nullif(regexp_replace(g.cells[1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS label
  FROM g JOIN secs ON g.row_idx >= secs.s + 3
),
stops AS (SELECT workbook, s, min(row_idx) AS stop_row FROM d WHERE (label IS NOT NULL AND (lower(label) LIKE 'notes%' OR contains(label, 'Enrollment Size') OR contains(label, 'Usage Stats'))) GROUP BY workbook, s),
kept AS (
  SELECT d.* FROM d LEFT JOIN stops USING (workbook, s)
  WHERE (stops.stop_row IS NULL OR d.row_idx < stops.stop_row)
    AND d.label IS NOT NULL AND lower(d.label) NOT IN ('year', 'total', 'totals')
),
out AS (
  SELECT kept.workbook, kept.row_idx, CAST(names.block_col AS INTEGER) AS block_col, kept.category, names.partner,
         names.location, coalesce(CASE WHEN kept.label IS NULL THEN NULL WHEN regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(kept.label, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END, kept.label) AS period,
         kept.cells[names.block_col + 1] AS enrollment_count, kept.cells[names.block_col + 2] AS notes
  FROM kept JOIN names USING (workbook, s)
)
SELECT * FROM out WHERE (enrollment_count IS NOT NULL AND enrollment_count <> '') OR (notes IS NOT NULL AND notes <> '')
