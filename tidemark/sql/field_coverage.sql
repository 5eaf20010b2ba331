-- field_coverage: populated and empty counts per top-level member, exact half-even percentages.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
WITH recs AS (
    SELECT data_object::JSON AS j FROM bronze_projects WHERE (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT')
),
members AS (
    SELECT k AS field, json_extract(j, '$."' || k || '"') AS v FROM recs, unnest(json_keys(j)) AS t(k)
),
typed AS (SELECT field, v, CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t FROM members),
counted AS (
    SELECT field,
           count(*) FILTER (WHERE NOT (t = 'null' OR (t = 'string' AND json_extract_string(v, '$') = '') OR (t = 'array' AND json_array_length(v) = 0)))::BIGINT AS populated,
           count(*) FILTER (WHERE t = 'null' OR (t = 'string' AND json_extract_string(v, '$') = '') OR (t = 'array' AND json_array_length(v) = 0))::BIGINT AS empty
    FROM typed GROUP BY field
),
total AS (SELECT count(*)::BIGINT AS n FROM recs),
scaled AS (
    SELECT c.*, (c.populated * 10000) // total.n AS q, (c.populated * 10000) % total.n AS r, total.n AS n FROM counted c, total
)
SELECT field, populated, empty,
       ((q + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r = n AND q % 2 = 1 THEN 1 ELSE 0 END) / 100.0)::DOUBLE AS coverage_pct
FROM scaled
ORDER BY coverage_pct DESC, field ASC
