-- partitioned_table_sink: rows stored per year partition.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT fiscal_year, count(*)::BIGINT AS rows FROM bronze_projects GROUP BY fiscal_year
