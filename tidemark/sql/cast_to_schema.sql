-- cast_to_schema: payload members as text cast to integers.
-- DuckDB reference over the source tables registered as views; load time 2026-07-05T00:00:00Z.
SELECT project_num, (CASE WHEN regexp_full_match(trim(award_amount, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(award_amount, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END) AS award_amount, (CASE WHEN regexp_full_match(trim(publication_count, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(publication_count, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END) AS publication_count,
       (CASE WHEN regexp_full_match(trim(appl_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(appl_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END) AS appl_id, fiscal_year
FROM (
    SELECT project_num, (CASE WHEN json_type(j, '$.award_amount') = 'VARCHAR' THEN json_extract_string(j, '$.award_amount') WHEN json_type(j, '$.award_amount') = 'NULL' THEN NULL ELSE json_extract(j, '$.award_amount')::VARCHAR END) AS award_amount, (CASE WHEN json_type(j, '$.publication_count') = 'VARCHAR' THEN json_extract_string(j, '$.publication_count') WHEN json_type(j, '$.publication_count') = 'NULL' THEN NULL ELSE json_extract(j, '$.publication_count')::VARCHAR END) AS publication_count,
           (CASE WHEN json_type(j, '$.appl_id') = 'VARCHAR' THEN json_extract_string(j, '$.appl_id') WHEN json_type(j, '$.appl_id') = 'NULL' THEN NULL ELSE json_extract(j, '$.appl_id')::VARCHAR END) AS appl_id, (CASE WHEN json_type(j, '$.fiscal_year') = 'VARCHAR' THEN json_extract_string(j, '$.fiscal_year') WHEN json_type(j, '$.fiscal_year') = 'NULL' THEN NULL ELSE json_extract(j, '$.fiscal_year')::VARCHAR END) AS fiscal_year
    FROM (SELECT project_num, (CASE WHEN (json_valid(data_object) AND json_type((CASE WHEN json_valid(data_object) THEN data_object END)::JSON) = 'OBJECT') THEN data_object END)::JSON AS j FROM bronze_projects)
)
