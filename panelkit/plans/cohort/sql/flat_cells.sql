-- Features are built as rows. One that no case has is empty, and would be pruned anyway.
-- uses: scores_with_doses, exposure_flags
WITH cases AS (SELECT DISTINCT case_id, pain_scale FROM cohort_scores),
readings AS (
    SELECT case_id, pain_scale, day_no, slot, measure, cell, true AS timed
    FROM (SELECT * REPLACE (if(dipi > 0, 1, dipi) AS dipi) FROM scores_with_doses)
    UNPIVOT INCLUDE NULLS (
        cell FOR measure IN (kuss, kuss_repeat, faces, faces_repeat, ppmd, dipi, dipi_repeat)
    )
    UNION ALL
    SELECT case_id, pain_scale, day_no, NULL, measure, cell, false
    FROM (FROM cases JOIN exposure_flags USING (case_id))
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (metamizol, paracetamol, ibuprofen, infusion, ponv))
),
summaries AS (
    SELECT
        case_id, pain_scale, measure, ending,
        min(cell) AS "min", trunc(median(cell))::BIGINT AS "median", max(cell) AS "max",
        coalesce(sum(cell), 0)::BIGINT AS "sum",
        CASE WHEN count(cell) = count(*) THEN max(cell)::BIGINT - min(cell) END AS "range"
    FROM (
        SELECT *, '' AS ending FROM readings
        UNION ALL
        SELECT *, '_day_' || day_no FROM readings WHERE timed AND day_no IN (0, 1, 2)
    )
    GROUP BY ALL
),
features (case_id, pain_scale, feature, feature_value) AS (
    SELECT case_id, pain_scale, measure || '_' || statistic || ending, cell
    FROM summaries UNPIVOT (cell FOR statistic IN ("min", "median", "max", "sum", "range"))
    UNION ALL
    SELECT case_id, pain_scale, concat_ws('_', measure, day_no, slot), cell
    FROM readings WHERE day_no IN (0, 1, 2) AND slot IN (0, 1, 2)
    UNION ALL
    SELECT case_id, pain_scale, measure || '_day' || day_no, cell
    FROM readings WHERE day_no IN (0, 1, 2) AND NOT timed
    UNION ALL
    SELECT case_id, pain_scale, 'nr_' || attribute, cell
    FROM (FROM cases JOIN cohort_cases USING (case_id))
    UNPIVOT (
        cell FOR attribute IN (COLUMNS(* EXCLUDE (case_id, pain_scale, dipidolor_01, sum_dipigabe)))
    )
),
kept AS (
    SELECT feature FROM features
    WHERE feature_value <> 0
    GROUP BY feature
    HAVING 158 * count(*) > (158 - 95) * (SELECT count(*) FROM cases)
)
SELECT *
FROM (SELECT *, unnest((SELECT list(feature) FROM kept)) AS feature FROM cases)
LEFT JOIN features USING (case_id, pain_scale, feature)
