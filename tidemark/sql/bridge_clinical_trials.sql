-- bridge_clinical_trials: star-schema table built from silver tables and the issued registry.
-- follows: star_schema
SELECT * FROM bridge_clinical_trials
