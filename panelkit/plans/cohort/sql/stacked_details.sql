SELECT 'scores' AS source_table, * FROM cohort_scores
UNION ALL BY NAME
SELECT 'doses' AS source_table, * FROM cohort_doses
UNION ALL BY NAME
SELECT 'drugs' AS source_table, * FROM cohort_drugs
UNION ALL BY NAME
SELECT
    'fluids' AS source_table, case_id, day_no,
    CASE WHEN isfinite(COLUMNS('trink|infusion|total')) THEN COLUMNS('trink|infusion|total') END,
    erbrechen, vomex
FROM cohort_fluids
