-- landing_scan: all landing lines with file facts (all years).
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT value, TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'FY([0-9]+)', 1) AS INTEGER) AS fiscal_year, TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date, regexp_extract(file_path, '[^/]*$') AS file_name, line_number FROM landing_lines
