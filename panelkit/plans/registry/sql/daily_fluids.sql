-- uses: last_forms
WITH days AS (
    SELECT id, weight, day_no, TRY_CAST(trunc(COLUMNS('^(drunk|infused|sick|treated)$')) AS INTEGER)
    FROM last_forms UNPIVOT INCLUDE NULLS ((drunk, infused, sick, treated) FOR day_no IN (
        (op_tag_trinkmennge_ml, op_tag_infusion_ml, erbrechen_op, vome) AS '0',
        (x1_tag_trinkmenge_ml, x1_tag_infusion_ml, erbrechen_1, vome1) AS '1',
        (x2_tag_trinkmenge_ml, x2_tag_infusion_ml, erbrechen_2_uhrzeit, vome2) AS '2'
    ))
)
SELECT
    id,
    day_no::INTEGER AS day_no,
    drunk::DOUBLE / nullif(weight, 0) AS trinkmenge,
    infused::DOUBLE / nullif(weight, 0) AS infusion,
    trinkmenge + infusion AS total_fluids,
    coalesce(sick, 0) AS erbrechen,
    coalesce(treated, 0) AS vomex
FROM days
