-- partition_path_date: date from year=/month=/day= folders.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT DISTINCT file_path,
       CASE WHEN regexp_matches(file_path, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})([^0-9]|$)')
            THEN TRY_STRPTIME(regexp_extract(file_path, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})([^0-9]|$)', 1) || '-' || regexp_extract(file_path, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})([^0-9]|$)', 2) || '-' || regexp_extract(file_path, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})([^0-9]|$)', 3), '%Y-%m-%d')::DATE END AS path_date
FROM landing_lines
