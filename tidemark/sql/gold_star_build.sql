-- gold_star_build: rows per star-schema table.
-- follows: star_schema
SELECT 'dim_grants' AS table_name, count(*)::BIGINT AS row_count FROM dim_grants
UNION ALL
SELECT 'dim_organizations' AS table_name, count(*)::BIGINT AS row_count FROM dim_organizations
UNION ALL
SELECT 'dim_personnel' AS table_name, count(*)::BIGINT AS row_count FROM dim_personnel
UNION ALL
SELECT 'dim_study_sections' AS table_name, count(*)::BIGINT AS row_count FROM dim_study_sections
UNION ALL
SELECT 'dim_agencies' AS table_name, count(*)::BIGINT AS row_count FROM dim_agencies
UNION ALL
SELECT 'fact_funding' AS table_name, count(*)::BIGINT AS row_count FROM fact_funding
UNION ALL
SELECT 'bridge_publications' AS table_name, count(*)::BIGINT AS row_count FROM bridge_publications
UNION ALL
SELECT 'bridge_clinical_trials' AS table_name, count(*)::BIGINT AS row_count FROM bridge_clinical_trials
UNION ALL
SELECT 'bridge_spending_categories' AS table_name, count(*)::BIGINT AS row_count FROM bridge_spending_categories
UNION ALL
SELECT 'bridge_terms' AS table_name, count(*)::BIGINT AS row_count FROM bridge_terms
