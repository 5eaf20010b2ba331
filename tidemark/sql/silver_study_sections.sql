-- silver_study_sections: the silver table built from the raw table.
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
)
SELECT project_num, fiscal_year, srg_code, srg_flex, sra_designator_code, sra_flex_code, group_code, study_section_name, ingestion_datetime, source_date FROM silver_study_sections
