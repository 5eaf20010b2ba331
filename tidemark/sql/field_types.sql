-- field_types: top-level members with their JSON types and record counts.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH recs AS (
    SELECT data_object::JSON AS j FROM bronze_projects WHERE (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT')
),
members AS (
    SELECT k AS field, json_extract(j, '$."' || k || '"') AS v FROM recs, unnest(json_keys(j)) AS t(k)
),
typed AS (SELECT field, v, CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t FROM members)
SELECT field, list_sort(list(DISTINCT t)) AS json_types, count(*)::BIGINT AS records FROM typed GROUP BY field
