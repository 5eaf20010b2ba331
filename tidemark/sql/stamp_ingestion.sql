-- stamp_ingestion: raw rows with this run's load time.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT project_num, fiscal_year, data_object, source_date, TIMESTAMPTZ '2026-07-05 00:00:00+00' AS ingestion_datetime FROM bronze_projects
