-- extract_usage_numbers: DuckDB statement of the job's result over the source tables.
SELECT location, period, workbook, received_at, circulation, (CASE WHEN regexp_full_match(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(circulation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) AS circulation_numeric,
       visitation, (CASE WHEN regexp_full_match(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN CAST(regexp_extract(replace(visitation, ',', ''), '[0-9.]+', 0) AS DOUBLE) END) AS visitation_numeric FROM library_usage
