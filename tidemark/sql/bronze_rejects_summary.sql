-- bronze_rejects_summary: rejected lines per landing file and reason.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT file_path, TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'FY([0-9]+)', 1) AS INTEGER) AS fiscal_year, TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date, reason,
       count(*)::BIGINT AS lines, min(line_number) AS first_line
FROM (
    SELECT file_path, line_number,
           CASE WHEN value IS NULL OR regexp_matches(value, '^[ \t\n\r\f\v]*$') THEN 'blank'
                WHEN NOT (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') THEN 'malformed'
                WHEN (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) IS NULL THEN 'no_key' END AS reason
    FROM landing_lines
) WHERE reason IS NOT NULL
GROUP BY file_path, reason
