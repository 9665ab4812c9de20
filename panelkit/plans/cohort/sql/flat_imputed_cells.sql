-- Features are built as rows; those of the flags have no pain scale until they are attached.
-- uses: filled_scores, scores_and_doses, exposure_flags, mean_imputed_cases
WITH cases AS (SELECT DISTINCT case_id, pain_scale FROM cohort_scores),
readings AS (
    SELECT case_id, pain_scale, day_no, slot, measure, cell
    FROM filled_scores UNPIVOT INCLUDE NULLS (cell FOR measure IN (kuss, faces, ppmd))
    UNION ALL
    SELECT
        case_id, pain_scale, day_no, slot, 'dipi',
        CASE WHEN found_in = 'both' THEN least(coalesce(dipi, 0), 1) END
    FROM scores_and_doses WHERE found_in <> 'doses'
    UNION ALL
    SELECT case_id, NULL, day_no, NULL, measure, coalesce(cell, 0)
    FROM exposure_flags
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (metamizol, paracetamol, ibuprofen, infusion, ponv))
),
summaries AS (
    SELECT
        case_id, pain_scale, measure, ending,
        min(cell) AS "min", median(cell) AS "median", max(cell) AS "max",
        coalesce(sum(cell), 0)::BIGINT AS "sum",
        CASE WHEN count(cell) = count(*) THEN max(cell)::BIGINT - min(cell) END AS "range"
    FROM (
        SELECT *, '' AS ending FROM readings
        UNION ALL
        SELECT *, '_day' || day_no
        FROM readings WHERE pain_scale IS NOT NULL AND day_no IN (0, 1, 2)
    )
    GROUP BY ALL
),
features (case_id, pain_scale, feature, cell) AS (
    SELECT case_id, pain_scale, measure || '_' || statistic || ending, cell
    FROM summaries UNPIVOT (cell FOR statistic IN ("min", "median", "max", "sum", "range"))
    UNION ALL
    SELECT case_id, pain_scale, concat_ws('_', measure, day_no, slot), cell
    FROM readings WHERE day_no IN (0, 1, 2) AND slot IN (0, 1, 2)
    UNION ALL
    SELECT case_id, pain_scale, measure || '_day' || day_no, cell
    FROM readings WHERE day_no IN (0, 1, 2) AND pain_scale IS NULL
),
pruned_once AS (
    FROM features
    QUALIFY 158 * count(nullif(cell, 0)) OVER (PARTITION BY feature) > (158 - 95) * if(
        pain_scale IS NULL,
        (SELECT count(DISTINCT case_id) FROM exposure_flags),
        (SELECT count(*) FROM cases)
    )
),
attached AS (
    SELECT case_id, cases.pain_scale, feature, trunc(cell)::BIGINT AS feature_value
    FROM cases JOIN (
        FROM pruned_once
        UNION ALL
        SELECT case_id, NULL, 'nr_' || attribute, cell
        FROM mean_imputed_cases
        UNPIVOT (cell FOR attribute IN (COLUMNS(* EXCLUDE (case_id, dipidolor_01, sum_dipigabe))))
    ) AS source USING (case_id)
    WHERE source.pain_scale IS NULL OR source.pain_scale = cases.pain_scale
),
kept AS (
    SELECT pain_scale, feature
    FROM attached JOIN (SELECT pain_scale, count(*) AS n FROM cases GROUP BY ALL) USING (pain_scale)
    WHERE feature_value <> 0
    GROUP BY pain_scale, feature, n
    HAVING 158 * count(*) > (158 - 95) * n
)
SELECT *
FROM cases JOIN kept USING (pain_scale) LEFT JOIN attached USING (case_id, pain_scale, feature)
