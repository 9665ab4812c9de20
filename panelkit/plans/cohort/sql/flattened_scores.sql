WITH ratings AS (
    SELECT DISTINCT case_id, pain_scale, day_no, slot, faces, kuss, ppmd FROM cohort_scores
),
summaries AS (
    SELECT
        case_id, pain_scale, day_no,
        min(COLUMNS('faces|kuss|ppmd')) AS '\0_min',
        median(COLUMNS('faces|kuss|ppmd')) AS '\0_median',
        max(COLUMNS('faces|kuss|ppmd')) AS '\0_max',
        coalesce(sum(COLUMNS('faces|kuss|ppmd')), 0)::BIGINT AS '\0_sum',
        CASE WHEN count(COLUMNS('faces|kuss|ppmd')) = count(*)
            THEN max(COLUMNS('faces|kuss|ppmd'))::BIGINT - min(COLUMNS('faces|kuss|ppmd'))
        END AS '\0_range',
        max(COLUMNS('faces|kuss|ppmd')) FILTER (slot = 0) AS '\0_0',
        max(COLUMNS('faces|kuss|ppmd')) FILTER (slot = 1) AS '\0_1',
        max(COLUMNS('faces|kuss|ppmd')) FILTER (slot = 2) AS '\0_2'
    FROM ratings
    GROUP BY case_id, pain_scale, ROLLUP (day_no)
)
SELECT
    case_id, pain_scale,
    max(COLUMNS('.*_(min|median|max|sum|range)')) FILTER (day_no IS NULL) AS '\0',
    max(COLUMNS('.*_(min|median|max|sum|range)')) FILTER (day_no = 0) AS '\0_day0',
    max(COLUMNS('.*_(min|median|max|sum|range)')) FILTER (day_no = 1) AS '\0_day1',
    max(COLUMNS('.*_(min|median|max|sum|range)')) FILTER (day_no = 2) AS '\0_day2',
    max(COLUMNS('(.*)_(\d)')) FILTER (day_no = 0) AS '\1_0_\2',
    max(COLUMNS('(.*)_(\d)')) FILTER (day_no = 1) AS '\1_1_\2',
    max(COLUMNS('(.*)_(\d)')) FILTER (day_no = 2) AS '\1_2_\2'
FROM summaries
GROUP BY case_id, pain_scale
