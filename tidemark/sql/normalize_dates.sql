-- normalize_dates: distinct date texts with their strict date.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH objs AS (SELECT data_object::JSON AS j FROM bronze_projects WHERE (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT')),
texts AS (
    SELECT (CASE WHEN json_type(j, '$.project_start_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_start_date') WHEN json_type(j, '$.project_start_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_start_date')::VARCHAR END) AS raw_text FROM objs
    UNION ALL SELECT (CASE WHEN json_type(j, '$.project_end_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_end_date') WHEN json_type(j, '$.project_end_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_end_date')::VARCHAR END) AS raw_text FROM objs
    UNION ALL SELECT (CASE WHEN json_type(j, '$.budget_start') = 'VARCHAR' THEN json_extract_string(j, '$.budget_start') WHEN json_type(j, '$.budget_start') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_start')::VARCHAR END) AS raw_text FROM objs
    UNION ALL SELECT (CASE WHEN json_type(j, '$.budget_end') = 'VARCHAR' THEN json_extract_string(j, '$.budget_end') WHEN json_type(j, '$.budget_end') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_end')::VARCHAR END) AS raw_text FROM objs
    UNION ALL SELECT (CASE WHEN json_type(j, '$.award_notice_date') = 'VARCHAR' THEN json_extract_string(j, '$.award_notice_date') WHEN json_type(j, '$.award_notice_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_notice_date')::VARCHAR END) AS raw_text FROM objs
)
SELECT DISTINCT raw_text,
       CASE WHEN regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?)?')
             AND TRY_STRPTIME(substr(raw_text, 1, 10), '%Y-%m-%d') IS NOT NULL
             AND (length(raw_text) = 10 OR TRY_STRPTIME(substr(raw_text, 12, 8), '%H:%M:%S') IS NOT NULL)
            THEN TRY_STRPTIME(substr(raw_text, 1, 10), '%Y-%m-%d')::DATE END AS normalized
FROM texts WHERE raw_text IS NOT NULL
