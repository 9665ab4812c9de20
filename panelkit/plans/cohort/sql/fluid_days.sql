-- The distinct rows of the fluids, with null for what is not a finite number.
SELECT DISTINCT
    case_id, day_no,
    CASE WHEN isfinite(COLUMNS('trinkmenge|infusion')) THEN COLUMNS('trinkmenge|infusion') END,
    erbrechen, vomex
FROM cohort_fluids
