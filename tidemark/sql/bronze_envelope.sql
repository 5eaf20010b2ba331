-- bronze_envelope: every landing line as a raw-table row.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) AS project_num, TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'FY([0-9]+)', 1) AS INTEGER) AS fiscal_year, value AS data_object, TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date, TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime
FROM landing_lines
