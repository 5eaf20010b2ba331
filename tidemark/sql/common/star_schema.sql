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
silver_projects AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(j, '$.appl_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.appl_id') AS BIGINT) END) AS appl_id,
        (CASE WHEN json_type(j, '$.subproject_id') = 'VARCHAR' THEN json_extract_string(j, '$.subproject_id') WHEN json_type(j, '$.subproject_id') = 'NULL' THEN NULL ELSE json_extract(j, '$.subproject_id')::VARCHAR END) AS subproject_id,
        (CASE WHEN json_type(j, '$.project_serial_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_serial_num') WHEN json_type(j, '$.project_serial_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_serial_num')::VARCHAR END) AS project_serial_num,
        (CASE WHEN json_type(j, '$.core_project_num') = 'VARCHAR' THEN json_extract_string(j, '$.core_project_num') WHEN json_type(j, '$.core_project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.core_project_num')::VARCHAR END) AS core_project_num,
        (CASE WHEN json_type(j, '$.activity_code') = 'VARCHAR' THEN json_extract_string(j, '$.activity_code') WHEN json_type(j, '$.activity_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.activity_code')::VARCHAR END) AS activity_code,
        (CASE WHEN json_type(j, '$.project_title') = 'VARCHAR' THEN json_extract_string(j, '$.project_title') WHEN json_type(j, '$.project_title') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_title')::VARCHAR END) AS project_title,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.project_start_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_start_date') WHEN json_type(j, '$.project_start_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_start_date')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.project_start_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_start_date') WHEN json_type(j, '$.project_start_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_start_date')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS project_start_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.project_end_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_end_date') WHEN json_type(j, '$.project_end_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_end_date')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.project_end_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_end_date') WHEN json_type(j, '$.project_end_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_end_date')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS project_end_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.budget_start') = 'VARCHAR' THEN json_extract_string(j, '$.budget_start') WHEN json_type(j, '$.budget_start') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_start')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.budget_start') = 'VARCHAR' THEN json_extract_string(j, '$.budget_start') WHEN json_type(j, '$.budget_start') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_start')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS budget_start_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.budget_end') = 'VARCHAR' THEN json_extract_string(j, '$.budget_end') WHEN json_type(j, '$.budget_end') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_end')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.budget_end') = 'VARCHAR' THEN json_extract_string(j, '$.budget_end') WHEN json_type(j, '$.budget_end') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_end')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS budget_end_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.award_notice_date') = 'VARCHAR' THEN json_extract_string(j, '$.award_notice_date') WHEN json_type(j, '$.award_notice_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_notice_date')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.award_notice_date') = 'VARCHAR' THEN json_extract_string(j, '$.award_notice_date') WHEN json_type(j, '$.award_notice_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_notice_date')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS award_notice_date,
        (CASE WHEN json_type(j, '$.award_type') = 'VARCHAR' THEN json_extract_string(j, '$.award_type') WHEN json_type(j, '$.award_type') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_type')::VARCHAR END) AS award_type,
        (CASE WHEN json_type(j, '$.award_amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.award_amount') AS BIGINT) END) AS award_amount,
        (CASE WHEN json_type(j, '$.direct_cost_amt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.direct_cost_amt') AS BIGINT) END) AS direct_cost_amt,
        (CASE WHEN json_type(j, '$.indirect_cost_amt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.indirect_cost_amt') AS BIGINT) END) AS indirect_cost_amt,
        (CASE WHEN json_type(j, '$.total_cost') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.total_cost') AS BIGINT) END) AS total_cost,
        (CASE WHEN json_type(j, '$.total_cost_sub_project') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.total_cost_sub_project') AS BIGINT) END) AS total_cost_sub_project,
        (CASE WHEN json_type(j, '$.abstract_text') = 'VARCHAR' THEN json_extract_string(j, '$.abstract_text') WHEN json_type(j, '$.abstract_text') = 'NULL' THEN NULL ELSE json_extract(j, '$.abstract_text')::VARCHAR END) AS abstract_text,
        (CASE WHEN json_type(j, '$.phr_text') = 'VARCHAR' THEN json_extract_string(j, '$.phr_text') WHEN json_type(j, '$.phr_text') = 'NULL' THEN NULL ELSE json_extract(j, '$.phr_text')::VARCHAR END) AS phr_text,
        (CASE WHEN json_type(j, '$.project_detail_url') = 'VARCHAR' THEN json_extract_string(j, '$.project_detail_url') WHEN json_type(j, '$.project_detail_url') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_detail_url')::VARCHAR END) AS project_detail_url,
        (CASE WHEN json_type(j, '$.contact_pi_name') = 'VARCHAR' THEN json_extract_string(j, '$.contact_pi_name') WHEN json_type(j, '$.contact_pi_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.contact_pi_name')::VARCHAR END) AS contact_pi_name,
        (CASE WHEN json_type(j, '$.publication_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.publication_count') AS INTEGER) END) AS publication_count,
        (CASE WHEN json_type(j, '$.arra_funded') = 'VARCHAR' THEN json_extract_string(j, '$.arra_funded') WHEN json_type(j, '$.arra_funded') = 'NULL' THEN NULL ELSE json_extract(j, '$.arra_funded')::VARCHAR END) AS arra_funded,
        (CASE WHEN json_type(j, '$.funding_mechanism') = 'VARCHAR' THEN json_extract_string(j, '$.funding_mechanism') WHEN json_type(j, '$.funding_mechanism') = 'NULL' THEN NULL ELSE json_extract(j, '$.funding_mechanism')::VARCHAR END) AS funding_mechanism,
        (CASE WHEN json_type(j, '$.cfda_code') = 'VARCHAR' THEN json_extract_string(j, '$.cfda_code') WHEN json_type(j, '$.cfda_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.cfda_code')::VARCHAR END) AS cfda_code,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec
) AS r
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, appl_id DESC NULLS LAST, subproject_id DESC NULLS LAST, project_serial_num DESC NULLS LAST, core_project_num DESC NULLS LAST, activity_code DESC NULLS LAST, project_title DESC NULLS LAST, project_start_date DESC NULLS LAST, project_end_date DESC NULLS LAST, budget_start_date DESC NULLS LAST, budget_end_date DESC NULLS LAST, award_notice_date DESC NULLS LAST, award_type DESC NULLS LAST, award_amount DESC NULLS LAST, direct_cost_amt DESC NULLS LAST, indirect_cost_amt DESC NULLS LAST, total_cost DESC NULLS LAST, total_cost_sub_project DESC NULLS LAST, abstract_text DESC NULLS LAST, phr_text DESC NULLS LAST, project_detail_url DESC NULLS LAST, contact_pi_name DESC NULLS LAST, publication_count DESC NULLS LAST, arra_funded DESC NULLS LAST, funding_mechanism DESC NULLS LAST, cfda_code DESC NULLS LAST) = 1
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
),
silver_program_officers AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e, '$.first_name') = 'VARCHAR' THEN json_extract_string(e, '$.first_name') WHEN json_type(e, '$.first_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.first_name')::VARCHAR END) AS first_name,
        (CASE WHEN json_type(e, '$.middle_name') = 'VARCHAR' THEN json_extract_string(e, '$.middle_name') WHEN json_type(e, '$.middle_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.middle_name')::VARCHAR END) AS middle_name,
        (CASE WHEN json_type(e, '$.last_name') = 'VARCHAR' THEN json_extract_string(e, '$.last_name') WHEN json_type(e, '$.last_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.last_name')::VARCHAR END) AS last_name,
        (CASE WHEN json_type(e, '$.full_name') = 'VARCHAR' THEN json_extract_string(e, '$.full_name') WHEN json_type(e, '$.full_name') = 'NULL' THEN NULL ELSE json_extract(e, '$.full_name')::VARCHAR END) AS full_name,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.program_officers') = 'ARRAY' THEN json_extract(j, '$.program_officers[*]') END) AS u(e)
) AS r
    WHERE full_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, full_name ORDER BY source_date DESC NULLS LAST, first_name DESC NULLS LAST, middle_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
),
silver_publications AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e, '$.pmid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.pmid') AS BIGINT) END) AS pmid,
        (CASE WHEN json_type(e, '$.pmc_id') = 'VARCHAR' THEN json_extract_string(e, '$.pmc_id') WHEN json_type(e, '$.pmc_id') = 'NULL' THEN NULL ELSE json_extract(e, '$.pmc_id')::VARCHAR END) AS pmc_id,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.publications') = 'ARRAY' THEN json_extract(j, '$.publications[*]') END) AS u(e)
) AS r
    WHERE pmid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, pmid ORDER BY source_date DESC NULLS LAST, pmc_id DESC NULLS LAST) = 1
),
silver_clinical_trials AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e, '$.nct_id') = 'VARCHAR' THEN json_extract_string(e, '$.nct_id') WHEN json_type(e, '$.nct_id') = 'NULL' THEN NULL ELSE json_extract(e, '$.nct_id')::VARCHAR END) AS nct_id,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.clinical_trials') = 'ARRAY' THEN json_extract(j, '$.clinical_trials[*]') END) AS u(e)
) AS r
    WHERE nct_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, nct_id ORDER BY source_date DESC NULLS LAST) = 1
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
),
silver_funding_agencies AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e, '$.code') = 'VARCHAR' THEN json_extract_string(e, '$.code') WHEN json_type(e, '$.code') = 'NULL' THEN NULL ELSE json_extract(e, '$.code')::VARCHAR END) AS ic_code,
        (CASE WHEN json_type(e, '$.abbreviation') = 'VARCHAR' THEN json_extract_string(e, '$.abbreviation') WHEN json_type(e, '$.abbreviation') = 'NULL' THEN NULL ELSE json_extract(e, '$.abbreviation')::VARCHAR END) AS ic_abbreviation,
        (CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN json_type(e, '$.name') = 'NULL' THEN NULL ELSE json_extract(e, '$.name')::VARCHAR END) AS ic_name,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.agency_ic_fundings') = 'ARRAY' THEN json_extract(j, '$.agency_ic_fundings[*]') END) AS u(e)
) AS r
    WHERE ic_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, ic_code ORDER BY source_date DESC NULLS LAST, ic_abbreviation DESC NULLS LAST, ic_name DESC NULLS LAST) = 1
),
silver_spending_categories AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN json_type(e, '$.name') = 'NULL' THEN NULL ELSE json_extract(e, '$.name')::VARCHAR END) AS category_name,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.spending_categories') = 'ARRAY' THEN json_extract(j, '$.spending_categories[*]') END) AS u(e)
) AS r
    WHERE category_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, category_name ORDER BY source_date DESC NULLS LAST) = 1
),
silver_terms AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) AS term_text,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec, UNNEST(CASE WHEN json_type(j, '$.terms') = 'ARRAY' THEN json_extract(j, '$.terms[*]') END) AS u(e)
) AS r
    WHERE term_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year, term_text ORDER BY source_date DESC NULLS LAST) = 1
),
silver_study_sections AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(j, '$.full_study_section.srg_code') = 'VARCHAR' THEN json_extract_string(j, '$.full_study_section.srg_code') WHEN json_type(j, '$.full_study_section.srg_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.full_study_section.srg_code')::VARCHAR END) AS srg_code,
        (CASE WHEN json_type(j, '$.full_study_section.srg_flex') = 'VARCHAR' THEN json_extract_string(j, '$.full_study_section.srg_flex') WHEN json_type(j, '$.full_study_section.srg_flex') = 'NULL' THEN NULL ELSE json_extract(j, '$.full_study_section.srg_flex')::VARCHAR END) AS srg_flex,
        (CASE WHEN json_type(j, '$.full_study_section.sra_designator_code') = 'VARCHAR' THEN json_extract_string(j, '$.full_study_section.sra_designator_code') WHEN json_type(j, '$.full_study_section.sra_designator_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.full_study_section.sra_designator_code')::VARCHAR END) AS sra_designator_code,
        (CASE WHEN json_type(j, '$.full_study_section.sra_flex_code') = 'VARCHAR' THEN json_extract_string(j, '$.full_study_section.sra_flex_code') WHEN json_type(j, '$.full_study_section.sra_flex_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.full_study_section.sra_flex_code')::VARCHAR END) AS sra_flex_code,
        (CASE WHEN json_type(j, '$.full_study_section.group_code') = 'VARCHAR' THEN json_extract_string(j, '$.full_study_section.group_code') WHEN json_type(j, '$.full_study_section.group_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.full_study_section.group_code')::VARCHAR END) AS group_code,
        (CASE WHEN json_type(j, '$.full_study_section.name') = 'VARCHAR' THEN json_extract_string(j, '$.full_study_section.name') WHEN json_type(j, '$.full_study_section.name') = 'NULL' THEN NULL ELSE json_extract(j, '$.full_study_section.name')::VARCHAR END) AS study_section_name,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date
    FROM rec
) AS r
    WHERE srg_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, srg_code DESC NULLS LAST, srg_flex DESC NULLS LAST, sra_designator_code DESC NULLS LAST, sra_flex_code DESC NULLS LAST, group_code DESC NULLS LAST, study_section_name DESC NULLS LAST) = 1
),
projects_x AS (
SELECT * FROM (
    SELECT
        (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num,
        (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
        (CASE WHEN json_type(j, '$.appl_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.appl_id') AS BIGINT) END) AS appl_id,
        (CASE WHEN json_type(j, '$.subproject_id') = 'VARCHAR' THEN json_extract_string(j, '$.subproject_id') WHEN json_type(j, '$.subproject_id') = 'NULL' THEN NULL ELSE json_extract(j, '$.subproject_id')::VARCHAR END) AS subproject_id,
        (CASE WHEN json_type(j, '$.project_serial_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_serial_num') WHEN json_type(j, '$.project_serial_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_serial_num')::VARCHAR END) AS project_serial_num,
        (CASE WHEN json_type(j, '$.core_project_num') = 'VARCHAR' THEN json_extract_string(j, '$.core_project_num') WHEN json_type(j, '$.core_project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.core_project_num')::VARCHAR END) AS core_project_num,
        (CASE WHEN json_type(j, '$.activity_code') = 'VARCHAR' THEN json_extract_string(j, '$.activity_code') WHEN json_type(j, '$.activity_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.activity_code')::VARCHAR END) AS activity_code,
        (CASE WHEN json_type(j, '$.project_title') = 'VARCHAR' THEN json_extract_string(j, '$.project_title') WHEN json_type(j, '$.project_title') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_title')::VARCHAR END) AS project_title,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.project_start_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_start_date') WHEN json_type(j, '$.project_start_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_start_date')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.project_start_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_start_date') WHEN json_type(j, '$.project_start_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_start_date')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS project_start_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.project_end_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_end_date') WHEN json_type(j, '$.project_end_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_end_date')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.project_end_date') = 'VARCHAR' THEN json_extract_string(j, '$.project_end_date') WHEN json_type(j, '$.project_end_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_end_date')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS project_end_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.budget_start') = 'VARCHAR' THEN json_extract_string(j, '$.budget_start') WHEN json_type(j, '$.budget_start') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_start')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.budget_start') = 'VARCHAR' THEN json_extract_string(j, '$.budget_start') WHEN json_type(j, '$.budget_start') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_start')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS budget_start_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.budget_end') = 'VARCHAR' THEN json_extract_string(j, '$.budget_end') WHEN json_type(j, '$.budget_end') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_end')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.budget_end') = 'VARCHAR' THEN json_extract_string(j, '$.budget_end') WHEN json_type(j, '$.budget_end') = 'NULL' THEN NULL ELSE json_extract(j, '$.budget_end')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS budget_end_date,
        (CASE WHEN regexp_matches((CASE WHEN json_type(j, '$.award_notice_date') = 'VARCHAR' THEN json_extract_string(j, '$.award_notice_date') WHEN json_type(j, '$.award_notice_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_notice_date')::VARCHAR END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])') THEN TRY_STRPTIME(substr((CASE WHEN json_type(j, '$.award_notice_date') = 'VARCHAR' THEN json_extract_string(j, '$.award_notice_date') WHEN json_type(j, '$.award_notice_date') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_notice_date')::VARCHAR END), 1, 10), '%Y-%m-%d')::DATE END) AS award_notice_date,
        (CASE WHEN json_type(j, '$.award_type') = 'VARCHAR' THEN json_extract_string(j, '$.award_type') WHEN json_type(j, '$.award_type') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_type')::VARCHAR END) AS award_type,
        (CASE WHEN json_type(j, '$.award_amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.award_amount') AS BIGINT) END) AS award_amount,
        (CASE WHEN json_type(j, '$.direct_cost_amt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.direct_cost_amt') AS BIGINT) END) AS direct_cost_amt,
        (CASE WHEN json_type(j, '$.indirect_cost_amt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.indirect_cost_amt') AS BIGINT) END) AS indirect_cost_amt,
        (CASE WHEN json_type(j, '$.total_cost') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.total_cost') AS BIGINT) END) AS total_cost,
        (CASE WHEN json_type(j, '$.total_cost_sub_project') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.total_cost_sub_project') AS BIGINT) END) AS total_cost_sub_project,
        (CASE WHEN json_type(j, '$.abstract_text') = 'VARCHAR' THEN json_extract_string(j, '$.abstract_text') WHEN json_type(j, '$.abstract_text') = 'NULL' THEN NULL ELSE json_extract(j, '$.abstract_text')::VARCHAR END) AS abstract_text,
        (CASE WHEN json_type(j, '$.phr_text') = 'VARCHAR' THEN json_extract_string(j, '$.phr_text') WHEN json_type(j, '$.phr_text') = 'NULL' THEN NULL ELSE json_extract(j, '$.phr_text')::VARCHAR END) AS phr_text,
        (CASE WHEN json_type(j, '$.project_detail_url') = 'VARCHAR' THEN json_extract_string(j, '$.project_detail_url') WHEN json_type(j, '$.project_detail_url') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_detail_url')::VARCHAR END) AS project_detail_url,
        (CASE WHEN json_type(j, '$.contact_pi_name') = 'VARCHAR' THEN json_extract_string(j, '$.contact_pi_name') WHEN json_type(j, '$.contact_pi_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.contact_pi_name')::VARCHAR END) AS contact_pi_name,
        (CASE WHEN json_type(j, '$.publication_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.publication_count') AS INTEGER) END) AS publication_count,
        (CASE WHEN json_type(j, '$.arra_funded') = 'VARCHAR' THEN json_extract_string(j, '$.arra_funded') WHEN json_type(j, '$.arra_funded') = 'NULL' THEN NULL ELSE json_extract(j, '$.arra_funded')::VARCHAR END) AS arra_funded,
        (CASE WHEN json_type(j, '$.funding_mechanism') = 'VARCHAR' THEN json_extract_string(j, '$.funding_mechanism') WHEN json_type(j, '$.funding_mechanism') = 'NULL' THEN NULL ELSE json_extract(j, '$.funding_mechanism')::VARCHAR END) AS funding_mechanism,
        (CASE WHEN json_type(j, '$.cfda_code') = 'VARCHAR' THEN json_extract_string(j, '$.cfda_code') WHEN json_type(j, '$.cfda_code') = 'NULL' THEN NULL ELSE json_extract(j, '$.cfda_code')::VARCHAR END) AS cfda_code,
        TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime,
        source_date,
        (CASE WHEN json_type(j, '$.project_num_split') = 'VARCHAR' THEN json_extract_string(j, '$.project_num_split') WHEN json_type(j, '$.project_num_split') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num_split')::VARCHAR END) AS project_num_split,
        (CASE WHEN json_type(j, '$.all_text') = 'VARCHAR' THEN json_extract_string(j, '$.all_text') WHEN json_type(j, '$.all_text') = 'NULL' THEN NULL ELSE json_extract(j, '$.all_text')::VARCHAR END) AS all_text
    FROM rec
) AS r
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, appl_id DESC NULLS LAST, subproject_id DESC NULLS LAST, project_serial_num DESC NULLS LAST, core_project_num DESC NULLS LAST, activity_code DESC NULLS LAST, project_title DESC NULLS LAST, project_start_date DESC NULLS LAST, project_end_date DESC NULLS LAST, budget_start_date DESC NULLS LAST, budget_end_date DESC NULLS LAST, award_notice_date DESC NULLS LAST, award_type DESC NULLS LAST, award_amount DESC NULLS LAST, direct_cost_amt DESC NULLS LAST, indirect_cost_amt DESC NULLS LAST, total_cost DESC NULLS LAST, total_cost_sub_project DESC NULLS LAST, abstract_text DESC NULLS LAST, phr_text DESC NULLS LAST, project_detail_url DESC NULLS LAST, contact_pi_name DESC NULLS LAST, publication_count DESC NULLS LAST, arra_funded DESC NULLS LAST, funding_mechanism DESC NULLS LAST, cfda_code DESC NULLS LAST, project_num_split DESC NULLS LAST, all_text DESC NULLS LAST) = 1
),
keys AS (
    SELECT DISTINCT project_num, fiscal_year FROM silver_projects WHERE project_num IS NOT NULL AND fiscal_year IS NOT NULL
),
new_keys AS (
    SELECT k.* FROM keys k
    WHERE NOT EXISTS (SELECT 1 FROM id_registry r WHERE r.project_num = k.project_num AND r.fiscal_year = k.fiscal_year)
),
mark AS (SELECT coalesce(max(id_number) FILTER (WHERE id_number < 100000000000), 0) AS m FROM id_registry),
numbered AS (
    SELECT project_num, fiscal_year, ((SELECT m FROM mark) + row_number() OVER (ORDER BY project_num, fiscal_year))::BIGINT AS id_number
    FROM new_keys
),
registry_after AS (
    SELECT issued_id, id_number, id_prefix, project_num, fiscal_year, issued_at FROM id_registry
    UNION ALL
    SELECT 'RGL-GR-' || lpad(id_number::VARCHAR, 13, '0') || '-1.0-1783209600', id_number, 'GR', project_num, fiscal_year, TIMESTAMPTZ '2026-07-05 00:00:00+00' FROM numbered
),
grant_ids AS (
    SELECT project_num, fiscal_year, issued_id AS grant_id FROM registry_after
    WHERE project_num IS NOT NULL AND fiscal_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY id_number, issued_id) = 1
),
dim_grants AS (
    SELECT g.grant_id, p.project_num, p.fiscal_year, p.appl_id, p.subproject_id, p.core_project_num, p.project_serial_num,
           p.activity_code, p.project_title, p.abstract_text, p.phr_text, p.project_detail_url, p.contact_pi_name,
           p.publication_count, p.project_start_date, p.project_end_date,
           p.project_num_split AS project_num_split_json, p.all_text
    FROM projects_x p LEFT JOIN grant_ids g ON p.project_num = g.project_num AND p.fiscal_year = g.fiscal_year
),
dim_organizations AS (SELECT DISTINCT org_key, org_name, org_city, org_state FROM project_organizations),
dim_personnel AS (
    SELECT 'PI' AS role_type, project_num, fiscal_year, profile_id, first_name, middle_name, last_name, full_name, is_contact_pi
    FROM silver_investigators
    UNION ALL
    SELECT 'PO', project_num, fiscal_year, NULL::BIGINT, first_name, middle_name, last_name, full_name, NULL::BOOLEAN
    FROM silver_program_officers
),
dim_study_sections AS (
    SELECT srg_code, srg_flex, sra_designator_code, sra_flex_code, group_code, study_section_name FROM silver_study_sections
    QUALIFY row_number() OVER (PARTITION BY srg_code ORDER BY source_date DESC NULLS LAST, srg_flex DESC NULLS LAST,
        sra_designator_code DESC NULLS LAST, sra_flex_code DESC NULLS LAST, group_code DESC NULLS LAST, study_section_name DESC NULLS LAST) = 1
),
dim_agencies AS (
    SELECT ic_code, ic_abbreviation, ic_name FROM (
        SELECT ic_code, ic_abbreviation, ic_name, source_date FROM silver_admin_agencies
        UNION ALL SELECT ic_code, ic_abbreviation, ic_name, source_date FROM silver_funding_agencies
    )
    QUALIFY row_number() OVER (PARTITION BY ic_code ORDER BY source_date DESC NULLS LAST, ic_abbreviation DESC NULLS LAST, ic_name DESC NULLS LAST) = 1
),
fact_funding AS (
    SELECT md5(coalesce(p.project_num, '') || '_' || coalesce(p.fiscal_year::VARCHAR, '')) AS funding_key,
           g.grant_id,
           (SELECT min(o.org_key) FROM project_organizations o WHERE o.project_num = p.project_num AND o.fiscal_year = p.fiscal_year) AS org_key,
           a.ic_code, p.project_num, p.fiscal_year, p.award_amount, p.direct_cost_amt, p.indirect_cost_amt, p.total_cost
    FROM silver_projects p
    LEFT JOIN grant_ids g ON p.project_num = g.project_num AND p.fiscal_year = g.fiscal_year
    LEFT JOIN silver_admin_agencies a ON p.project_num = a.project_num AND p.fiscal_year = a.fiscal_year
),
bridge_publications AS (
    SELECT g.grant_id, t.project_num, t.fiscal_year, t.pmid, t.pmc_id FROM silver_publications t
    LEFT JOIN grant_ids g ON t.project_num = g.project_num AND t.fiscal_year = g.fiscal_year
),
bridge_clinical_trials AS (
    SELECT g.grant_id, t.project_num, t.fiscal_year, t.nct_id FROM silver_clinical_trials t
    LEFT JOIN grant_ids g ON t.project_num = g.project_num AND t.fiscal_year = g.fiscal_year
),
bridge_spending_categories AS (
    SELECT g.grant_id, t.project_num, t.fiscal_year, t.category_name FROM silver_spending_categories t
    LEFT JOIN grant_ids g ON t.project_num = g.project_num AND t.fiscal_year = g.fiscal_year
),
bridge_terms AS (
    SELECT g.grant_id, t.project_num, t.fiscal_year, t.term_text FROM silver_terms t
    LEFT JOIN grant_ids g ON t.project_num = g.project_num AND t.fiscal_year = g.fiscal_year
)
