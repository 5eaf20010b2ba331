-- agency_funding_trend: yearly funding per administering institute with the change from its previous funded year.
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
yearly AS (
    SELECT a.ic_abbreviation, a.ic_name, a.fiscal_year,
           count(DISTINCT a.project_num)::BIGINT AS project_count,
           sum(p.award_amount)::BIGINT AS total_awards,
           avg(p.award_amount)::DOUBLE AS avg_award
    FROM silver_admin_agencies a JOIN silver_projects p ON a.project_num = p.project_num AND a.fiscal_year = p.fiscal_year
    GROUP BY a.ic_abbreviation, a.ic_name, a.fiscal_year
)
SELECT ic_abbreviation, ic_name, fiscal_year, project_count, total_awards, avg_award,
       total_awards - lag(total_awards) OVER (PARTITION BY ic_abbreviation, ic_name ORDER BY fiscal_year ASC NULLS FIRST) AS awards_change
FROM yearly
