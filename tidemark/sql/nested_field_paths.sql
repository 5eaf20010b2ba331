-- nested_field_paths: every nested path with its JSON types.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH RECURSIVE recs AS (
    SELECT data_object::JSON AS j FROM bronze_projects WHERE (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT')
),
walk(path, v) AS (
    SELECT k, json_extract(j, '$."' || k || '"') FROM recs, unnest(json_keys(j)) AS t(k)
    UNION ALL
    SELECT c.p, c.v FROM walk, unnest(
        CASE WHEN json_type(v) = 'OBJECT' THEN list_transform(json_keys(v), lambda k: {'p': path || '.' || k, 'v': json_extract(v, '$."' || k || '"')})
             WHEN json_type(v) = 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda e: {'p': path || '[]', 'v': e}) END
    ) AS u(c)
)
SELECT path, list_sort(list(DISTINCT CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END)) AS json_types FROM walk GROUP BY path
