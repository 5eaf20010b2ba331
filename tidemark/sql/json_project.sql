-- json_project: typed members of each raw payload.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num, (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
       (CASE WHEN json_type(j, '$.appl_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.appl_id') AS BIGINT) END) AS appl_id, (CASE WHEN json_type(j, '$.award_amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.award_amount') AS BIGINT) END) AS award_amount,
       (CASE WHEN json_type(j, '$.organization.org_name') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_name') WHEN json_type(j, '$.organization.org_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_name')::VARCHAR END) AS org_name, source_date
FROM (SELECT (CASE WHEN (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT') THEN data_object END)::JSON AS j, source_date FROM bronze_projects)
