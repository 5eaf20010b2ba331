-- grant_versions: per grant and extract date, the landed version and the award change.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH keyed AS (
    SELECT (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) AS project_num, TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), 'FY([0-9]+)', 1) AS INTEGER) AS fiscal_year, TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d')::DATE AS source_date, value AS data_object
    FROM landing_lines WHERE (CASE WHEN (json_valid(value) AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON) = 'OBJECT') AND json_type((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(value) THEN value END)::JSON, '$.project_num') END) IS NOT NULL
),
per_day AS (
    SELECT project_num, fiscal_year, source_date, count(DISTINCT data_object)::BIGINT AS versions, max(data_object) AS payload
    FROM keyed GROUP BY ALL
),
facts AS (
    SELECT project_num, fiscal_year, source_date, versions,
           (CASE WHEN json_type(payload::JSON, '$.award_amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload::JSON, '$.award_amount') AS BIGINT) END) AS award_amount,
           CASE WHEN json_type(payload::JSON, '$.publications') = 'ARRAY' THEN json_array_length(payload::JSON, '$.publications')::INTEGER END AS publication_count
    FROM per_day
)
SELECT project_num, fiscal_year, source_date, versions, award_amount, publication_count,
       lag(award_amount) OVER w AS previous_award_amount,
       award_amount - lag(award_amount) OVER w AS award_change
FROM facts
WINDOW w AS (PARTITION BY project_num, fiscal_year ORDER BY source_date ASC NULLS FIRST)
