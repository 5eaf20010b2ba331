-- changed_keys_refresh: the raw keys a landing load inserts or updates, with the action.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT * FROM (
WITH env AS (
    SELECT (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) AS project_num, TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'FY([0-9]+)', 1) AS INTEGER) AS fiscal_year, value AS data_object,
           TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date, TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime, file_path
    FROM landing_lines
),
src AS (
    SELECT project_num, fiscal_year, data_object, source_date, ingestion_datetime FROM env
    WHERE project_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, file_path DESC, data_object DESC) = 1
)
SELECT s.project_num, s.fiscal_year, s.source_date, t.source_date AS target_source_date,
       CASE WHEN t.present IS NULL THEN 'insert'
            WHEN s.source_date IS NOT NULL AND t.source_date IS NOT NULL AND s.source_date > t.source_date THEN 'update'
            ELSE 'keep' END AS action
FROM src s LEFT JOIN (SELECT *, true AS present FROM bronze_projects) t
  ON t.project_num = s.project_num AND t.fiscal_year = s.fiscal_year
) AS outcomes
WHERE action <> 'keep'
