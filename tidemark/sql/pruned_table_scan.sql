-- pruned_table_scan: four columns for years '2023,2024'.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT project_num, fiscal_year, data_object, source_date FROM bronze_projects WHERE fiscal_year IN (2023, 2024)
