-- bronze_ingest: the raw table after loading every landing line.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH env AS (
    SELECT (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) AS project_num, TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'FY([0-9]+)', 1) AS INTEGER) AS fiscal_year, value AS data_object,
           TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date, TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime, file_path
    FROM landing_lines
),
src AS (
    SELECT project_num, fiscal_year, data_object, source_date, ingestion_datetime FROM env
    WHERE project_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, file_path DESC, data_object DESC) = 1
),
tgt AS (SELECT *, true AS present FROM bronze_projects)
SELECT
    CASE WHEN take THEN s_project_num ELSE t.project_num END AS project_num,
    CASE WHEN take THEN s_fiscal_year ELSE t.fiscal_year END AS fiscal_year,
    CASE WHEN take THEN s_data_object ELSE t.data_object END AS data_object,
    CASE WHEN take THEN s_source_date ELSE t.source_date END AS source_date,
    CASE WHEN take THEN s_ingestion_datetime ELSE t.ingestion_datetime END AS ingestion_datetime
FROM (
    SELECT t.*, s.project_num AS s_project_num, s.fiscal_year AS s_fiscal_year, s.data_object AS s_data_object,
           s.source_date AS s_source_date, s.ingestion_datetime AS s_ingestion_datetime,
           (s.project_num IS NOT NULL AND (t.present IS NULL OR s.source_date > t.source_date)) AS take
    FROM tgt t FULL OUTER JOIN src s ON t.project_num = s.project_num AND t.fiscal_year = s.fiscal_year
) AS t
