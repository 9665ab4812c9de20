-- uses: fluid_days
SELECT
    case_id, day_no,
    (COLUMNS('metamizol|paracetamol|ibuprofen|infusion') > 0)::INTEGER,
    greatest(erbrechen > 0, vomex > 0)::INTEGER AS ponv
FROM (SELECT DISTINCT * FROM cohort_drugs) FULL JOIN fluid_days USING (case_id, day_no)
