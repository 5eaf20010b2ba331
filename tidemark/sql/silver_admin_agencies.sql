-- silver_admin_agencies: the silver table built from the raw table.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH objects AS (
    SELECT * FROM bronze_projects
    WHERE json_valid(data_object) AND json_type(data_object::JSON) = 'OBJECT'
),
newest AS (
    SELECT * FROM objects
    QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, data_object DESC) = 1
),
rec AS (
    SELECT data_object::JSON AS j, source_date FROM newest
),
silver_admin_agencies AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(j, '$.agency_ic_admin.code') = 'VARCHAR' THEN json_extract_string(j, '$.agency_ic_admin.code') WHEN json_type(j, '$.agency_ic_admin.code') = 'NULL' THEN NULL ELSE json_extract(j, '$.agency_ic_admin.code')::VARCHAR END) AS ic_code,
        (CASE WHEN json_type(j, '$.agency_ic_admin.abbreviation') = 'VARCHAR' THEN json_extract_string(j, '$.agency_ic_admin.abbreviation') WHEN json_type(j, '$.agency_ic_admin.abbreviation') = 'NULL' THEN NULL ELSE json_extract(j, '$.agency_ic_admin.abbreviation')::VARCHAR END) AS ic_abbreviation,
        (CASE WHEN json_type(j, '$.agency_ic_admin.name') = 'VARCHAR' THEN json_extract_string(j, '$.agency_ic_admin.name') WHEN json_type(j, '$.agency_ic_admin.name') = 'NULL' THEN NULL ELSE json_extract(j, '$.agency_ic_admin.name')::VARCHAR END) AS ic_name,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec
) AS r
    WHERE ic_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, ic_code DESC NULLS LAST, ic_abbreviation DESC NULLS LAST, ic_name DESC NULLS LAST) = 1
)
SELECT project_num, fiscal_year, ic_code, ic_abbreviation, ic_name, ingestion_datetime, source_date FROM silver_admin_agencies
