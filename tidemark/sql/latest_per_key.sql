-- latest_per_key: newest raw row per key.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT * FROM bronze_projects
QUALIFY row_number() OVER (PARTITION BY project_num, fiscal_year ORDER BY source_date DESC NULLS LAST, data_object DESC NULLS LAST, ingestion_datetime DESC NULLS LAST) = 1
