SELECT
    coalesce(s.case_id, d.case_id) AS case_id,
    coalesce(s.day_no, d.day_no) AS day_no,
    coalesce(s.slot, d.slot) AS slot,
    CASE WHEN s.case_id IS NULL THEN 'doses' WHEN d.case_id IS NULL THEN 'scores' ELSE 'both' END
        AS found_in,
    pain_scale, kuss, kuss_repeat, faces, faces_repeat, ppmd, dipi, dipi_repeat
FROM (SELECT DISTINCT * FROM cohort_scores) AS s
FULL JOIN (SELECT DISTINCT * FROM cohort_doses) AS d
    ON s.case_id = d.case_id AND s.day_no = d.day_no AND s.slot IS NOT DISTINCT FROM d.slot
