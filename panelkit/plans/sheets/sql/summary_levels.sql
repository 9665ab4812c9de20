-- uses: slot_score_cells
SELECT
    grain, pseudo_id, day_no, measure,
    count(*) AS n_rows,
    min(score) AS min_score,
    median(score) AS median_score,
    max(score) AS max_score,
    coalesce(sum(score), 0)::BIGINT AS sum_score,
    CASE WHEN count(score) = count(*) THEN max(score) - min(score) END AS range_score
FROM (
    SELECT 'child_day' AS grain, pseudo_id, day_no, measure, score FROM slot_score_cells
    UNION ALL
    SELECT 'child', pseudo_id, NULL, measure, score FROM slot_score_cells
    UNION ALL
    SELECT 'overall', NULL, NULL, measure, score FROM slot_score_cells
)
GROUP BY ALL
