SELECT
    case_id, day_no, slot, pain_scale,
    coalesce(
        last_value(COLUMNS('^(kuss|faces|ppmd)$') IGNORE NULLS)
            OVER (stay ROWS UNBOUNDED PRECEDING),
        first_value(COLUMNS('^(kuss|faces|ppmd)$') IGNORE NULLS)
            OVER (stay ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )
FROM (SELECT DISTINCT * FROM cohort_scores)
WINDOW stay AS (PARTITION BY case_id ORDER BY day_no, slot NULLS LAST)
