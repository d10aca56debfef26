-- catalog_categories: DuckDB statement of the job's result over the source tables.
SELECT category, sheet, CAST(dense_rank() OVER (ORDER BY category) AS INTEGER) AS category_position,
       count(*) OVER (PARTITION BY category) AS sheet_count FROM sheet_catalog
