-- project_organizations: the silver table built from the raw table.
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
project_organizations AS (
SELECT * FROM (
    SELECT
        md5(coalesce((CASE WHEN json_type(j, '$.organization.org_name') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_name') WHEN json_type(j, '$.organization.org_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_name')::VARCHAR END), '') || '_' || coalesce((CASE WHEN json_type(j, '$.organization.org_city') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_city') WHEN json_type(j, '$.organization.org_city') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_city')::VARCHAR END), '') || '_' || coalesce((CASE WHEN json_type(j, '$.organization.org_state') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_state') WHEN json_type(j, '$.organization.org_state') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_state')::VARCHAR END), '')) AS org_key,
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(j, '$.organization.org_name') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_name') WHEN json_type(j, '$.organization.org_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_name')::VARCHAR END) AS org_name,
        (CASE WHEN json_type(j, '$.organization.org_city') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_city') WHEN json_type(j, '$.organization.org_city') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_city')::VARCHAR END) AS org_city,
        (CASE WHEN json_type(j, '$.organization.org_state') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_state') WHEN json_type(j, '$.organization.org_state') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_state')::VARCHAR END) AS org_state,
        (CASE WHEN json_type(j, '$.organization.org_state_name') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_state_name') WHEN json_type(j, '$.organization.org_state_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_state_name')::VARCHAR END) AS org_state_name,
        (CASE WHEN json_type(j, '$.organization.org_country') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_country') WHEN json_type(j, '$.organization.org_country') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_country')::VARCHAR END) AS org_country,
        (CASE WHEN json_type(j, '$.organization.org_zipcode') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_zipcode') WHEN json_type(j, '$.organization.org_zipcode') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_zipcode')::VARCHAR END) AS org_zipcode,
        (CASE WHEN json_type(j, '$.organization.org_fips') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_fips') WHEN json_type(j, '$.organization.org_fips') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_fips')::VARCHAR END) AS org_fips,
        (CASE WHEN json_type(j, '$.organization.dept_type') = 'VARCHAR' THEN json_extract_string(j, '$.organization.dept_type') WHEN json_type(j, '$.organization.dept_type') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.dept_type')::VARCHAR END) AS dept_type,
        (CASE WHEN json_type(j, '$.organization.org_duns') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_duns') WHEN json_type(j, '$.organization.org_duns') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_duns')::VARCHAR END) AS org_duns,
        (CASE WHEN json_type(j, '$.organization.org_uei') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_uei') WHEN json_type(j, '$.organization.org_uei') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_uei')::VARCHAR END) AS org_uei,
        (CASE WHEN json_type(j, '$.organization.org_ipf_code') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_ipf_code') WHEN json_type(j, '$.organization.org_ipf_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_ipf_code')::VARCHAR END) AS org_ipf_code,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec
) AS r
    WHERE org_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_key, project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, org_name DESC NULLS LAST, org_city DESC NULLS LAST, org_state DESC NULLS LAST, org_state_name DESC NULLS LAST, org_country DESC NULLS LAST, org_zipcode DESC NULLS LAST, org_fips DESC NULLS LAST, dept_type DESC NULLS LAST, org_duns DESC NULLS LAST, org_uei DESC NULLS LAST, org_ipf_code DESC NULLS LAST) = 1
)
SELECT org_key, project_num, fiscal_year, org_name, org_city, org_state, org_state_name, org_country, org_zipcode, org_fips, dept_type, org_duns, org_uei, org_ipf_code, ingestion_datetime, source_date FROM project_organizations
