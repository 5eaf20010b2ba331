-- silver_investigators: the silver table built from the raw table.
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
silver_investigators AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e, '$.profile_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.profile_id') AS BIGINT) END) AS profile_id,
        (CASE WHEN json_type(e, '$.first_name') = 'VARCHAR' THEN json_extract_string(e, '$.first_name') WHEN json_type(e, '$.first_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.first_name')::VARCHAR END) AS first_name,
        (CASE WHEN json_type(e, '$.middle_name') = 'VARCHAR' THEN json_extract_string(e, '$.middle_name') WHEN json_type(e, '$.middle_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.middle_name')::VARCHAR END) AS middle_name,
        (CASE WHEN json_type(e, '$.last_name') = 'VARCHAR' THEN json_extract_string(e, '$.last_name') WHEN json_type(e, '$.last_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.last_name')::VARCHAR END) AS last_name,
        (CASE WHEN json_type(e, '$.full_name') = 'VARCHAR' THEN json_extract_string(e, '$.full_name') WHEN json_type(e, '$.full_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.full_name')::VARCHAR END) AS full_name,
        (CASE WHEN json_type(e, '$.is_contact_pi') = 'BOOLEAN' THEN json_extract_string(e, '$.is_contact_pi') = 'true' END) AS is_contact_pi,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.principal_investigators') = 'ARRAY' THEN json_extract(j, '$.principal_investigators[*]') END) AS u(e)
) AS r
    WHERE profile_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, profile_id ORDER BY source_date DESC NULLS LAST, first_name DESC NULLS LAST, middle_name DESC NULLS LAST, last_name DESC NULLS LAST, full_name DESC NULLS LAST, is_contact_pi DESC NULLS LAST) = 1
)
SELECT project_num, fiscal_year, profile_id, first_name, middle_name, last_name, full_name, is_contact_pi, ingestion_datetime, source_date FROM silver_investigators
