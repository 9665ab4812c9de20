SELECT
    case_id,
    coalesce(COLUMNS(* EXCLUDE (case_id))::DOUBLE, avg(COLUMNS(* EXCLUDE (case_id))) OVER ())
FROM cohort_cases
