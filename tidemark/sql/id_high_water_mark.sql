-- id_high_water_mark: highest number below the reserved range.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT coalesce(max(id_number) FILTER (WHERE id_number < 100000000000), 0)::BIGINT AS high_water_mark FROM id_registry
