-- file_name_date: extract date per landing file.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT DISTINCT file_path, TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date FROM landing_lines
