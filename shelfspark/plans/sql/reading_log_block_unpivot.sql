-- reading_log_block_unpivot: DuckDB statement of the job's result over the source tables.
WITH g AS (SELECT * FROM sheet_grid WHERE sheet = 'Monthly Reading Logs'),
secs AS (SELECT * FROM (VALUES ('Early Learning', 1, 3, 10), ('School Library', 13, 15, 32),
                               ('Public/Community Library', 36, 38, 44)) t(category, name_row, first_row, end_row)),
names AS (
  SELECT workbook, category, b AS block_col, location, (SELECT p.partner FROM partner_codes p WHERE contains(location, p.partner) ORDER BY p.position LIMIT 1) AS partner FROM (
    SELECT g.workbook, secs.category, b, nullif(regexp_replace(g.cells[b + 1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS location
    FROM g JOIN secs ON g.row_idx = secs.name_row, unnest(range(0, len(g.cells), 4)) u(b))
  WHERE location IS NOT NULL AND location NOT IN ('Month/Year', 'Year', 'Mo/Yr')
),
d AS (SELECT g.workbook, secs.category, g.row_idx, g.cells FROM g JOIN secs
      ON g.row_idx >= secs.first_row AND g.row_idx < secs.end_row),
x AS (
  SELECT d.workbook, d.row_idx, CAST(n.block_col AS INTEGER) AS block_col, d.category, n.partner, n.location,
         nullif(regexp_replace(d.cells[n.block_col + 1], '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS raw, d.cells[n.block_col + 2] AS books_read,
         d.cells[n.block_col + 3] AS met_minimum, d.cells[n.block_col + 4] AS notes
  FROM d JOIN names n USING (workbook, category)
),
y AS (SELECT *, coalesce(CASE WHEN raw IS NULL THEN NULL WHEN regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' OR lower(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IN ('nan', 'total', 'totals') THEN NULL WHEN regexp_full_match(replace(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '(?i)fall[0-9]{4}') THEN 'Fall ' || substr(replace(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 5, 4) WHEN regexp_matches(replace(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/][0-9]{2,4}') THEN substr(replace(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), 1, 4) || '-' || right(regexp_extract(replace(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', ''), '^[0-9]{4}[-/]([0-9]{2,4})', 1), 2) ELSE replace(replace(regexp_replace(raw, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ' - ', '-'), ' ', '') END, raw) AS period FROM x WHERE raw IS NOT NULL AND lower(raw) NOT IN ('total', 'totals'))
SELECT workbook, row_idx, block_col, category, partner, location, period, books_read, met_minimum, notes
FROM y WHERE regexp_matches(period, '[0-9]') AND (books_read IS NOT NULL OR met_minimum IS NOT NULL)
