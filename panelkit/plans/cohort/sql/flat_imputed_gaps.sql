-- uses: flat_imputed_cells
SELECT
    pain_scale, feature,
    count(*) AS n_cases,
    count(*) - count(feature_value) AS n_null,
    100 * n_null / n_cases AS pct_null,
    count(*) FILTER (complete) AS n_complete
FROM (
    SELECT *, bool_and(feature_value IS NOT NULL) OVER (PARTITION BY case_id, pain_scale) complete
    FROM flat_imputed_cells
)
GROUP BY pain_scale, feature
