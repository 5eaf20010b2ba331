-- investigator_funding: per investigator name, publications and total award.
-- follows: star_schema
SELECT d.full_name, count(DISTINCT b.pmid)::BIGINT AS publication_count, sum(f.award_amount)::BIGINT AS total_funding
FROM dim_personnel d
JOIN fact_funding f ON d.project_num = f.project_num
LEFT JOIN bridge_publications b ON b.project_num = d.project_num
WHERE d.role_type = 'PI'
GROUP BY d.full_name
ORDER BY total_funding DESC NULLS LAST, d.full_name ASC NULLS FIRST
