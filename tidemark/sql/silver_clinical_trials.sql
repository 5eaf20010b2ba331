-- silver_clinical_trials: the silver table built from the raw table.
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
)
SELECT project_num, fiscal_year, nct_id, ingestion_datetime, source_date FROM silver_clinical_trials
