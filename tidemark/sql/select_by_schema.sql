-- select_by_schema: key, year, date, then load time.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT project_num, fiscal_year, source_date, ingestion_datetime FROM bronze_projects
