-- bronze_rejects: lines that cannot enter the raw table.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT * FROM (
    SELECT file_path, line_number, value,
           CASE WHEN value IS NULL OR regexp_matches(value, '^[ \t\n\r\f\v]*$') THEN 'blank'
                WHEN NOT (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') THEN 'malformed'
                WHEN (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) IS NULL THEN 'no_key' END AS reason
    FROM landing_lines
) WHERE reason IS NOT NULL
