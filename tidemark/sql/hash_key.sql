-- hash_key: distinct organisation triples with their MD5 key.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT DISTINCT org_name, org_city, org_state,
       md5(coalesce(org_name, '') || '_' || coalesce(org_city, '') || '_' || coalesce(org_state, '')) AS org_key
FROM (
    SELECT (CASE WHEN json_type(j, '$.organization.org_name') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_name') WHEN json_type(j, '$.organization.org_name') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_name')::VARCHAR END) AS org_name, (CASE WHEN json_type(j, '$.organization.org_city') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_city') WHEN json_type(j, '$.organization.org_city') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_city')::VARCHAR END) AS org_city,
           (CASE WHEN json_type(j, '$.organization.org_state') = 'VARCHAR' THEN json_extract_string(j, '$.organization.org_state') WHEN json_type(j, '$.organization.org_state') = 'NULL' THEN NULL ELSE json_extract(j, '$.organization.org_state')::VARCHAR END) AS org_state
    FROM (SELECT data_object::JSON AS j FROM bronze_projects WHERE (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT'))
    WHERE json_type(j, '$.organization') = 'OBJECT'
)
