-- uses: slot_score_cells
SELECT
    measure, pseudo_id, interv,
    count(*) AS n_rows,
    min(score) AS min_score,
    trunc(median(score))::BIGINT AS med_score,
    max(score) AS max_score
FROM slot_score_cells
WHERE interv IN (0, 1) AND score IS NOT NULL
GROUP BY measure, pseudo_id, interv
QUALIFY count(*) OVER (PARTITION BY measure, pseudo_id) = 2
