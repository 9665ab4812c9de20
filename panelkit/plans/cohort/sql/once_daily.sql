-- uses: scores_with_doses, fluid_days
WITH slots AS (
    SELECT case_id, pain_scale, day_no, slot, COLUMNS('^(kuss|faces|ppmd)$')::BIGINT, dipi_boli dipi
    FROM scores_with_doses
),
days AS (
    SELECT
        case_id, pain_scale, day_no,
        min(COLUMNS('^(kuss|faces|ppmd|dipi)$')) AS '\1_min',
        trunc(median(COLUMNS('^(kuss|faces|ppmd|dipi)$')))::BIGINT AS '\1_median',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) AS '\1_max',
        coalesce(sum(COLUMNS('^(kuss|faces|ppmd|dipi)$')), 0)::BIGINT AS '\1_sum',
        CASE WHEN count(COLUMNS('^(kuss|faces|ppmd|dipi)$')) = count(*)
            THEN max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) - min(COLUMNS('^(kuss|faces|ppmd|dipi)$'))
        END AS '\1_range',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) FILTER (slot = 0) AS '\1_time0',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) FILTER (slot = 1) AS '\1_time1',
        max(COLUMNS('^(kuss|faces|ppmd|dipi)$')) FILTER (slot = 2) AS '\1_time2'
    FROM slots
    GROUP BY case_id, pain_scale, day_no
)
SELECT
    days.*,
    TRY_CAST(trunc(
        CASE WHEN COLUMNS('metamizol|paracetamol|ibuprofen|infusion') > 0
            THEN 1 ELSE COLUMNS('metamizol|paracetamol|ibuprofen|infusion') END
    ) AS INTEGER),
    greatest(erbrechen, vomex) AS ponv
FROM days
LEFT JOIN (SELECT DISTINCT * FROM cohort_drugs) USING (case_id, day_no)
LEFT JOIN fluid_days USING (case_id, day_no)
