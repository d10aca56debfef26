-- subtotal_reconciliation: DuckDB statement of the job's result over the source tables.
SELECT workbook, category,
       CAST(sum(CASE WHEN location = 'TOTAL' THEN coalesce(books_distributed, 0) ELSE 0 END) AS BIGINT) AS subtotal,
       CAST(sum(CASE WHEN location IS DISTINCT FROM 'TOTAL' THEN coalesce(books_distributed, 0) ELSE 0 END) AS BIGINT) AS detail,
       CAST(sum(CASE WHEN location = 'TOTAL' THEN coalesce(books_distributed, 0) ELSE 0 END)
          - sum(CASE WHEN location IS DISTINCT FROM 'TOTAL' THEN coalesce(books_distributed, 0) ELSE 0 END) AS BIGINT) AS difference
FROM dissemination GROUP BY workbook, category HAVING count(*) FILTER (WHERE location = 'TOTAL') > 0
