-- array_unnest: one row per publication with an integer pmid.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT * FROM (
    SELECT (CASE WHEN json_type(j, '$.project_num') = 'VARCHAR' THEN json_extract_string(j, '$.project_num') WHEN json_type(j, '$.project_num') = 'NULL' THEN NULL ELSE json_extract(j, '$.project_num')::VARCHAR END) AS project_num, (CASE WHEN json_type(j, '$.fiscal_year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.fiscal_year') AS INTEGER) END) AS fiscal_year,
           (CASE WHEN json_type(e, '$.pmid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.pmid') AS BIGINT) END) AS pmid, (CASE WHEN json_type(e, '$.pmc_id') = 'VARCHAR' THEN json_extract_string(e, '$.pmc_id') WHEN json_type(e, '$.pmc_id') = 'NULL' THEN NULL ELSE json_extract(e, '$.pmc_id')::VARCHAR END) AS pmc_id
    FROM (SELECT data_object::JSON AS j FROM bronze_projects WHERE (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT')),
         UNNEST(CASE WHEN json_type(j, '$.publications') = 'ARRAY' THEN json_extract(j, '$.publications[*]') END) AS u(e)
) WHERE pmid IS NOT NULL
